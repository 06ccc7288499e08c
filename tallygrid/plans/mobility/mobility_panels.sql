-- uses: dated_reports
WITH domestic AS (SELECT * FROM dated_reports WHERE country_region_code = 'US' AND date >= DATE '2020-02-15'),
resolved AS (
    SELECT 'country' AS level, 'US' AS region, * FROM domestic WHERE sub_region_1 IS NULL AND sub_region_2 IS NULL
    UNION ALL
    SELECT 'state', abbreviation, domestic.*
    FROM domestic JOIN state_codes ON state_name = sub_region_1 WHERE sub_region_2 IS NULL
    UNION ALL
    SELECT 'county', printf('%05d', fips), domestic.*
    FROM domestic
    JOIN state_codes ON state_name = sub_region_1
    JOIN county_codes ON state = abbreviation AND county_name = replace(sub_region_2, ' County', '')
),
latest AS (
    SELECT * FROM resolved QUALIFY row_number() OVER (PARTITION BY level, region, date ORDER BY report_no DESC) = 1
)
SELECT
    level, region, date, COLUMNS('_percent_change_from_baseline$'),
    CASE
        WHEN count(overall_index) OVER recent = 7 THEN avg(overall_index) OVER recent
        WHEN count(*) OVER recent < 7 AND level <> 'country' THEN coalesce(overall_index, 0)
        ELSE 0
    END AS overall_pct_change
FROM latest
WINDOW recent AS (PARTITION BY level, region ORDER BY date ROWS 6 PRECEDING)
