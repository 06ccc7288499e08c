-- uses: facility_weeks
WITH peaks AS (
    SELECT *, max(residents_total_confirmed) OVER (PARTITION BY provider_number ORDER BY week_ending) AS running_peak
    FROM facility_weeks WHERE residents_total_confirmed IS NOT NULL
)
SELECT
    provider_number, week_ending, running_peak,
    running_peak - lag(running_peak, 1, 0) OVER weeks AS new_confirmed,
    (week_ending - lag(week_ending) OVER weeks)::INT AS days_since_previous,
    CASE WHEN occupied_beds > 0 THEN 1000 * new_confirmed / occupied_beds END AS per_1000_residents
FROM peaks
WINDOW weeks AS (PARTITION BY provider_number ORDER BY week_ending)
