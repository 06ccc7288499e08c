-- uses: county_totals
WITH shifted AS (
    SELECT *, lag(total, 1, 0) OVER (PARTITION BY feed, county_fips ORDER BY date) AS previous
    FROM county_totals WHERE date >= DATE '2020-02-15'
)
SELECT
    feed, county_fips, date, total,
    if(count(previous) OVER recent = 7, avg(previous) OVER recent, 0) AS trailing_mean,
    total - trailing_mean AS excess
FROM shifted
WINDOW recent AS (PARTITION BY feed, county_fips ORDER BY date ROWS 6 PRECEDING)
