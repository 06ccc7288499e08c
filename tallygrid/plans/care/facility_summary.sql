-- uses: facility_peaks
SELECT
    count(*) FILTER (peak_confirmed > 0) AS facilities_with_cases,
    count(*) FILTER (peak_resident_deaths > 0) AS facilities_with_deaths,
    coalesce(sum(peak_resident_deaths), 0)::BIGINT AS resident_deaths,
    coalesce(sum(peak_staff_deaths), 0)::BIGINT AS staff_deaths
FROM facility_peaks
