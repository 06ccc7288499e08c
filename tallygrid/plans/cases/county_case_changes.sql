-- Each county's case totals with their change over a day and over a week.
-- uses: county_totals
SELECT
    county_fips, state, date, total,
    total - lag(total) OVER days AS increment,
    total - lag(total, 7) OVER days AS weekly_cases
FROM county_totals
WHERE feed = 'cases'
WINDOW days AS (PARTITION BY county_fips ORDER BY date)
