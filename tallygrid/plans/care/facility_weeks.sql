-- The latest report per facility and week.
SELECT *
FROM facility_reports
WHERE provider_number IS NOT NULL AND week_ending IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider_number, week_ending ORDER BY report_no DESC) = 1
