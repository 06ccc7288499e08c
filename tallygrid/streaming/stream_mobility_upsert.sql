-- uses: dated_reports
SELECT report_no, sub_region_1, sub_region_2, date, COLUMNS('_percent_change_from_baseline$')
FROM dated_reports
WHERE country_region_code = 'US' AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sub_region_1, sub_region_2, date ORDER BY report_no DESC) = 1
