-- uses: facility_weekly_increments
WITH active AS (
    SELECT *, week_ending - lag(week_ending) OVER (PARTITION BY provider_number ORDER BY week_ending) AS gap
    FROM facility_weekly_increments WHERE new_confirmed > 0
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY provider_number ORDER BY week_ending) AS outbreak
    FROM active
)
SELECT
    provider_number, min(week_ending) AS first_week, max(week_ending) AS last_week, count(*)::INT AS active_weeks,
    sum(new_confirmed)::BIGINT AS new_confirmed
FROM numbered
GROUP BY provider_number, outbreak
