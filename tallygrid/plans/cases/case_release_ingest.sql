-- uses: landed_csv_fields
WITH fields AS (
    SELECT *, if(regexp_full_match(trim(field), '-?[0-9]+'), try_cast(field AS BIGINT), NULL) AS number
    FROM landed_csv_fields WHERE path LIKE 'cases/%'
),
records AS (
    SELECT
        path, record_no, split_part(path, '/', 2)::DATE AS release_date,
        max(number) FILTER (title = 'countyFIPS') AS county_fips, max(field) FILTER (title = 'State') AS state
    FROM fields GROUP BY path, record_no
),
latest AS (
    SELECT * FROM records
    WHERE county_fips > 0 AND county_fips <> 6000
    QUALIFY row_number() OVER (PARTITION BY release_date, county_fips ORDER BY path DESC, record_no DESC) = 1
)
SELECT
    release_date, county_fips, try_strptime(title, ['%m/%d/%y', '%m/%d/%Y', '%Y-%m-%d'])::DATE AS date,
    state, number AS cases
FROM latest JOIN fields USING (path, record_no)
WHERE date IS NOT NULL
