-- uses: county_totals, first_population
WITH counties AS (
    SELECT
        county_fips, days.state, population AS p, total / population AS r,
        sum(total) OVER (PARTITION BY days.state) / sum(population) OVER (PARTITION BY days.state) AS m
    FROM county_totals AS days JOIN first_population USING (county_fips)
    WHERE feed = 'deaths' AND date = (SELECT max(date) FROM county_totals)
        AND total IS NOT NULL AND days.state IS NOT NULL AND population > 0
),
spreads AS (
    SELECT *, sum(p * (r - m) ^ 2) OVER peers / sum(p) OVER peers - m / avg(p) OVER peers AS a
    FROM counties WINDOW peers AS (PARTITION BY state)
)
SELECT
    county_fips, state, 1e5 * r AS raw_per_100k, if(a > 0 AND m > 0, a / (a + m / p), 0) AS weight,
    1e5 * (m + weight * (r - m)) AS shrunk_per_100k
FROM spreads
