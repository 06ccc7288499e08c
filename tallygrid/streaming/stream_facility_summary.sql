-- uses: facility_peaks
SELECT
    state, count(*) AS facilities,
    count(*) FILTER (peak_confirmed > 0) AS facilities_with_cases,
    count(*) FILTER (peak_resident_deaths > 0) AS facilities_with_deaths,
    coalesce(sum(peak_resident_deaths), 0)::BIGINT AS resident_deaths,
    coalesce(sum(peak_staff_deaths), 0)::BIGINT AS staff_deaths
FROM facility_peaks
JOIN (
    SELECT provider_number, coalesce(arg_max(provider_state, report_no), '') AS state FROM facility_reports GROUP BY ALL
) USING (provider_number)
GROUP BY state
