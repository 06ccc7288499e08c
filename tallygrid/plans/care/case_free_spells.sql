WITH weeks AS (
    SELECT * FROM facility_reports
    WHERE provider_number IS NOT NULL AND week_ending IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY provider_number, week_ending ORDER BY report_no DESC) = 1
),
spells AS (
    SELECT *, lead(week_ending) OVER history AS ends_on, lead(residents_total_confirmed) OVER history > 0 AS event
    FROM weeks
    WHERE residents_total_confirmed IS NOT NULL
    WINDOW history AS (PARTITION BY provider_number ORDER BY week_ending)
    QUALIFY max(residents_total_confirmed) OVER history <= 0
)
SELECT
    week_ending AS starts_on, ends_on, event, ln(all_beds) AS beds, occupied_beds / all_beds AS occupancy,
    (staff_shortage IS NOT DISTINCT FROM 'Y')::DOUBLE AS shortage
FROM spells
WHERE ends_on IS NOT NULL AND all_beds > 0 AND occupied_beds IS NOT NULL
