-- uses: dated_reports
WITH judged AS (
    SELECT
        report_no,
        CASE
            WHEN country_region_code IS DISTINCT FROM 'US' THEN 'foreign'
            WHEN date IS NULL THEN 'bad_date'
            WHEN coalesce(sub_region_1, sub_region_2) IS NOT NULL
                AND NOT EXISTS (FROM state_codes WHERE state_name = sub_region_1) THEN 'unknown_state'
            WHEN report_no < max(report_no) OVER same_day THEN 'replaced'
            WHEN overall_index IS NULL THEN 'empty'
            ELSE 'accepted'
        END AS status
    FROM dated_reports
    WINDOW same_day AS (PARTITION BY country_region_code, sub_region_1, sub_region_2, report_date)
)
SELECT report_no, status, count(*) AS copies FROM judged GROUP BY ALL
