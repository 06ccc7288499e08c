-- uses: county_observations_union
WITH days AS (
    SELECT
        county_fips, measure, date, count(*) AS reports,
        dense_rank() OVER (PARTITION BY measure ORDER BY date) AS step,
        max(date) OVER (PARTITION BY measure) AS feed_end
    FROM county_observations_union GROUP BY county_fips, measure, date
)
SELECT
    county_fips, measure, min(date) AS first_date, max(date) AS last_date, count(*) AS dates,
    count(*) FILTER (reports > 1) AS repeated_dates, max(step) - min(step) + 1 - count(*) AS missing_dates,
    (max(feed_end) - max(date))::INT AS lag_days
FROM days
GROUP BY county_fips, measure
