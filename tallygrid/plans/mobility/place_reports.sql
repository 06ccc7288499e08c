-- The dated domestic reports on counties.
-- uses: dated_reports
SELECT *
FROM dated_reports
WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL AND sub_region_2 IS NOT NULL AND date IS NOT NULL
