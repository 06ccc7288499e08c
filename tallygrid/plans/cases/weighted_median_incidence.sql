-- uses: county_case_rates
WITH members AS (
    SELECT 'state' AS level, state AS region, * FROM county_case_rates WHERE state IS NOT NULL
    UNION ALL SELECT 'country', 'US', * FROM county_case_rates
),
shares AS (
    SELECT
        level, region, date, weekly_per_100k,
        sum(population) OVER (PARTITION BY level, region, date ORDER BY weekly_per_100k) AS at_or_below,
        sum(population) OVER (PARTITION BY level, region, date) AS everyone
    FROM members WHERE weekly_cases IS NOT NULL
)
SELECT
    level, region, date, max(everyone)::BIGINT AS population,
    min(weekly_per_100k) FILTER (2 * at_or_below >= everyone) AS median_per_100k,
    min(weekly_per_100k) FILTER (10 * at_or_below >= 9 * everyone) AS p90_per_100k
FROM shares
GROUP BY level, region, date
