-- uses: employment_report_ingest
WITH months AS (SELECT * FROM employment_report_ingest WHERE status = 'accepted'),
peaks AS (
    SELECT *, arg_max(unemp_rate, month) OVER (PARTITION BY fips) AS latest_rate
    FROM months WHERE month > DATE '2020-02-01'
    QUALIFY row_number() OVER (PARTITION BY fips ORDER BY unemp_rate DESC, month) = 1
)
SELECT
    fips, february.unemp_rate AS baseline_rate, peaks.month AS peak_month, peaks.unemp_rate AS peak_rate, latest_rate,
    nullif(february.employed, 0) - nullif(peaks.employed, 0) AS jobs_lost,
    CASE WHEN peak_rate > baseline_rate THEN (peak_rate - latest_rate) / (peak_rate - baseline_rate) END
        AS recovered_share
FROM months AS february JOIN peaks USING (fips)
WHERE february.month = DATE '2020-02-01'
