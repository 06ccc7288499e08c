SELECT
    provider_number, count(DISTINCT report_no) AS reports, max(residents_total_confirmed) AS peak_confirmed,
    max(residents_total_deaths) AS peak_resident_deaths, max(staff_total_deaths) AS peak_staff_deaths,
    first(residents_total_confirmed ORDER BY week_ending DESC, report_no DESC)
        FILTER (residents_total_confirmed IS NOT NULL AND week_ending IS NOT NULL) AS latest_confirmed,
    coalesce(latest_confirmed < peak_confirmed, false) AS below_peak
FROM facility_reports
WHERE provider_number IS NOT NULL
GROUP BY provider_number
