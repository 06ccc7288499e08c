-- uses: county_totals
WITH changes AS (
    SELECT county_fips, date, total, total - lag(total, 1, 0) OVER (PARTITION BY county_fips ORDER BY date) AS more
    FROM county_totals
    WHERE feed = 'cases' AND date BETWEEN DATE '2020-02-15' AND DATE '2020-07-31'
)
SELECT
    county_fips, date, total AS cases,
    if(count(more) OVER recent = 7, greatest(avg(more) OVER recent, 0), 0) AS new_cases,
    CASE
        WHEN date <= DATE '2020-06-30' THEN DATE '2020-06-30'
        WHEN date <= DATE '2020-07-10' THEN DATE '2020-07-10'
        WHEN date <= DATE '2020-07-20' THEN DATE '2020-07-20'
        ELSE DATE '2020-07-31'
    END AS loaded_through
FROM changes
WINDOW recent AS (PARTITION BY county_fips ORDER BY date ROWS 6 PRECEDING)
