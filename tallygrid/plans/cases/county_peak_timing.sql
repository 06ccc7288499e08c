-- uses: county_totals
WITH weeks AS (
    SELECT *, total - lag(total, 7) OVER (PARTITION BY feed, county_fips ORDER BY date) AS weekly FROM county_totals
),
peaks AS (
    SELECT * FROM weeks WHERE weekly > 0
    QUALIFY row_number() OVER (PARTITION BY feed, county_fips ORDER BY weekly DESC, date) = 1
)
SELECT
    counties.county_fips, c.date AS peak_case_date, c.weekly AS peak_cases,
    d.date AS peak_death_date, d.weekly AS peak_deaths, (d.date - c.date)::INT AS lag_days
FROM (SELECT DISTINCT county_fips FROM county_totals WHERE feed = 'cases') AS counties
LEFT JOIN peaks AS c ON c.county_fips = counties.county_fips AND c.feed = 'cases'
LEFT JOIN peaks AS d ON d.county_fips = counties.county_fips AND d.feed = 'deaths'
