-- uses: county_case_rates, county_neighbors
WITH rates AS (SELECT * FROM county_case_rates WHERE weekly_cases IS NOT NULL)
SELECT
    own.county_fips, own.date, own.weekly_per_100k AS own_per_100k, count(other.county_fips) AS neighbors,
    1e5 * sum(other.weekly_cases) / sum(other.population) AS neighbor_per_100k
FROM rates AS own
LEFT JOIN county_neighbors AS link ON link.fips = own.county_fips
LEFT JOIN rates AS other ON other.county_fips = link.neighbor AND other.date = own.date
GROUP BY ALL
