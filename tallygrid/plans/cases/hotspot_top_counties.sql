-- uses: county_case_rates
SELECT
    state, date,
    (row_number() OVER (PARTITION BY state, date ORDER BY weekly_per_100k DESC, county_fips))::INT AS position,
    county_fips, weekly_cases, weekly_per_100k
FROM county_case_rates
WHERE weekly_cases > 0 AND state IS NOT NULL
QUALIFY position <= 5
