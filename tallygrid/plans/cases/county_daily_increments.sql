-- uses: county_totals
SELECT
    feed, county_fips, date, total,
    total - lag(total, 1, 0) OVER (PARTITION BY feed, county_fips ORDER BY date) AS increment,
    if(increment < 0, 0, increment) AS floored_increment
FROM county_totals
