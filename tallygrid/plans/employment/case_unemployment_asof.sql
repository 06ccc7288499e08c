-- uses: county_totals, employment_report_ingest
WITH months AS (
    SELECT try_cast(fips AS BIGINT) AS code, month, last_day(month) AS ended, arg_max(unemp_rate, line_no) AS unemp_rate
    FROM employment_report_ingest WHERE status = 'accepted' GROUP BY ALL
)
SELECT county_fips, date, total AS cases, month, unemp_rate, (date - ended)::INT AS age_days
FROM (FROM county_totals WHERE feed = 'cases')
ASOF LEFT JOIN months ON code = county_fips AND ended < date
