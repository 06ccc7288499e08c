-- uses: count_cells, housing_cells, employment_report_ingest
FROM (
    SELECT feed AS measure, row_no AS source_no, date, county_fips, total::DOUBLE AS value
    FROM count_cells WHERE total IS NOT NULL
    UNION ALL
    SELECT feed, row_no, month_end, county_fips, figure FROM housing_cells WHERE feed = 'home_value'
    UNION ALL
    SELECT 'unemp_rate', line_no, month, try_cast(fips AS BIGINT), unemp_rate
    FROM employment_report_ingest WHERE status IN ('accepted', 'replaced')
)
WHERE county_fips > 0 AND county_fips <> 6000
