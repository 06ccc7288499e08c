-- uses: place_reports
SELECT
    sub_region_1, date_trunc('week', date)::DATE AS week_start,
    count(*) FILTER (NOT late) AS timely_reports, count(*) FILTER (late) AS late_reports,
    avg(overall_index) FILTER (NOT late) AS mean_index
FROM (SELECT DISTINCT ON (report_no) *, received_at::DATE - date > 14 AS late FROM place_reports)
GROUP BY ALL
