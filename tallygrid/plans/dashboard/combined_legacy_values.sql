-- uses: published_rows, mobility_panels, employment_panels
WITH shifted AS (
    SELECT *, lag(deaths, 1, 0) OVER (PARTITION BY level, region ORDER BY date) AS previous FROM published_rows
),
older AS (
    SELECT
        level, region, date, population, unemp_rate,
        if(level = 'country', deaths - if(count(*) OVER recent = 7, avg(previous) OVER recent, 0), new_deaths)
            AS new_deaths
    FROM shifted
    WINDOW recent AS (PARTITION BY level, region ORDER BY date ROWS 6 PRECEDING)
)
SELECT
    level, region, date, new_deaths,
    CASE WHEN population > 0 THEN 1e5 * new_deaths / population END AS new_deaths_per_100k,
    if(level = 'county', labor.unemp_rate, older.unemp_rate / 100) AS unemp_rate, overall_pct_change
FROM older
LEFT JOIN employment_panels AS labor USING (level, region, date)
LEFT JOIN mobility_panels USING (level, region, date)
