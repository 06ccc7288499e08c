WITH places AS (
    SELECT sub_region_1, sub_region_2, count(DISTINCT report_no) AS reports
    FROM mobility_reports
    WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL AND sub_region_2 IS NOT NULL
    GROUP BY ALL
)
SELECT
    sub_region_1, sub_region_2,
    CASE WHEN count(abbreviation) = 0 THEN 'unknown_state' WHEN count(fips) = 0 THEN 'unknown_county'
        ELSE 'ambiguous' END AS reason,
    count(fips) AS matches, reports
FROM places
LEFT JOIN state_codes ON state_name = sub_region_1
LEFT JOIN county_codes ON state = abbreviation AND county_name = replace(sub_region_2, ' County', '')
GROUP BY sub_region_1, sub_region_2, reports
HAVING count(fips) <> 1
