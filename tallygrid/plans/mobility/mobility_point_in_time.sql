-- uses: place_reports
WITH versions AS (
    SELECT
        *, max(report_no) OVER (PARTITION BY sub_region_1, sub_region_2, date) AS final_report,
        unnest(['2020-04-01', '2020-05-01', '2020-06-01', '2020-07-01', '2020-08-01']::DATE[]) AS cutoff
    FROM place_reports
),
known AS (
    SELECT * FROM versions WHERE received_at < cutoff::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY cutoff, sub_region_1, sub_region_2, date ORDER BY report_no DESC) = 1
)
SELECT
    cutoff, sub_region_1, sub_region_2, count(*) AS known_days, max(date) AS latest_date,
    arg_max_null(overall_index, date) AS overall_index, count(*) FILTER (report_no < final_report) AS days_revised_later
FROM known
GROUP BY ALL
