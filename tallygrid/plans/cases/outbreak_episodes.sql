-- uses: county_case_rates
WITH high AS (
    SELECT *, date - (row_number() OVER (PARTITION BY county_fips ORDER BY date))::INT AS run
    FROM county_case_rates WHERE 1000 * weekly_cases >= population
)
SELECT
    county_fips, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS high_days,
    first(date ORDER BY weekly_cases DESC, date) AS peak_date, max(weekly_per_100k) AS peak_per_100k,
    max(date) = (SELECT max(date) FROM county_case_rates) AS ongoing
FROM high
GROUP BY county_fips, run
HAVING count(*) >= 7
