-- The last row per feed, region and readable date.
SELECT
    if(feed = 'national', 'country', 'state') AS level, if(feed = 'national', 'US', state) AS region,
    if(report_date BETWEEN 10000101 AND 99991231, try_strptime(report_date::TEXT, '%Y%m%d')::DATE, NULL) AS date,
    positive, positive_increase, total_test_results, total_test_results_increase
FROM testing_daily
WHERE date IS NOT NULL AND (feed = 'national' OR (feed = 'states' AND state IS NOT NULL))
QUALIFY row_number() OVER (PARTITION BY level, region, date ORDER BY row_no DESC) = 1
