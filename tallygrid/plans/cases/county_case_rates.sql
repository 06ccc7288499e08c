-- The case rows of counties with residents, with rates per 100,000.
-- uses: county_case_changes, first_population
SELECT
    days.*, population,
    100000 * total / population AS total_per_100k,
    100000 * weekly_cases / population AS weekly_per_100k
FROM county_case_changes AS days
JOIN first_population USING (county_fips)
WHERE population > 0
