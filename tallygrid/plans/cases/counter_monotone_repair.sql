-- uses: county_totals
WITH repaired AS (
    SELECT
        feed, county_fips, date, total,
        min(total) OVER (PARTITION BY feed, county_fips ORDER BY date DESC) AS repaired_total
    FROM county_totals WHERE total IS NOT NULL
)
SELECT
    *, total - repaired_total AS removed,
    repaired_total - lag(repaired_total, 1, 0) OVER (PARTITION BY feed, county_fips ORDER BY date) AS repaired_increment
FROM repaired
