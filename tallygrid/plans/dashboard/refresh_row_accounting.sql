-- uses: employment_report_ingest
WITH count_rows AS (
    SELECT feed, county_fips, state_fips, row_no = max(row_no) OVER (PARTITION BY feed, county_fips) AS is_last
    FROM county_counts
    WHERE feed IN ('cases', 'deaths')
),
known_places AS (
    SELECT NULL AS state_name, NULL AS county_name
    UNION SELECT state_name, NULL FROM state_codes
    UNION SELECT state_name, county_name FROM county_codes JOIN state_codes ON state = abbreviation
),
screened_reports AS (
    SELECT
        report_no, sub_region_1, replace(sub_region_2, ' County', '') AS county,
        if(regexp_full_match(report_date, '\d{4}-\d\d-\d\d'), try_cast(report_date AS DATE), NULL) AS date,
        CASE
            WHEN country_region_code IS DISTINCT FROM 'US' THEN 'foreign'
            WHEN date IS NULL THEN 'bad_date'
            WHEN date < DATE '2020-02-15' THEN 'early'
            WHEN NOT EXISTS (
                FROM known_places
                WHERE state_name IS NOT DISTINCT FROM sub_region_1
                    AND county_name IS NOT DISTINCT FROM replace(sub_region_2, ' County', '')
            ) THEN 'unmatched'
        END AS flaw
    FROM mobility_reports
),
outcomes AS (
    SELECT feed, CASE
        WHEN county_fips IS NULL OR county_fips < 1 OR county_fips = 6000 THEN 'no_county'
        WHEN NOT is_last THEN 'replaced'
        WHEN county_fips NOT IN (SELECT county_fips FROM county_population) THEN 'unmatched'
        WHEN feed = 'deaths' AND NOT EXISTS (
            FROM count_rows AS c
            WHERE c.feed = 'cases' AND c.is_last AND c.county_fips = own.county_fips AND c.state_fips = own.state_fips
        ) THEN 'unmatched'
    END AS outcome
    FROM count_rows AS own
    UNION ALL
    SELECT 'mobility', CASE
        WHEN flaw IS NOT NULL THEN flaw
        WHEN report_no < max(report_no) OVER (PARTITION BY flaw, sub_region_1, county, date) THEN 'replaced'
        WHEN row_number() OVER (PARTITION BY report_no) > 1 THEN 'copy'
    END
    FROM screened_reports
    UNION ALL
    SELECT 'employment', CASE WHEN status <> 'accepted' THEN status WHEN year(month) < 2020 THEN 'early' END
    FROM employment_report_ingest
    UNION ALL
    SELECT feed, CASE
        WHEN feed = 'rent' AND (zip IS NULL OR zip NOT IN (SELECT zip FROM zip_counties)) THEN 'unmatched'
        WHEN feed = 'home_value' AND fips IS NULL THEN 'no_county'
        WHEN feed = 'home_value' AND row_no < max(row_no) OVER (PARTITION BY feed, fips) THEN 'replaced'
        WHEN first_cell IS NULL THEN 'empty'
    END
    FROM (
        SELECT *, state_code_fips * 1000 + municipal_code_fips AS fips, coalesce(*COLUMNS('^m2020_')) AS first_cell
        FROM housing_indexes
    )
    WHERE feed IN ('rent', 'home_value')
)
SELECT
    feed, coalesce(outcome, 'kept') AS outcome, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS rows_in
FROM outcomes
GROUP BY 1, 2
