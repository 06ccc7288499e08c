-- uses: landed_csv_fields
WITH fields AS (
    SELECT *, if(regexp_full_match(trim(field), '-?[0-9]+'), try_cast(field AS BIGINT), NULL) AS number
    FROM landed_csv_fields WHERE path LIKE 'hospital/%'
),
records AS (
    SELECT
        max(field) FILTER (title = 'state') AS state,
        max(field) FILTER (title = 'state_name') AS state_name,
        try_strptime(max(field) FILTER (title = 'collection_date' AND length(field) = 9), '%d%b%Y')::DATE AS date,
        max(number) FILTER (title = 'beds_total') AS beds_total,
        max(number) FILTER (title = 'beds_occupied') AS beds_occupied,
        max(number) FILTER (title = 'beds_epidemic') AS beds_epidemic,
        max(number) FILTER (title = 'icu_occupied') AS icu_occupied,
        max(field) FILTER (title = 'notes') AS notes
    FROM fields GROUP BY path, record_no
)
SELECT if(state = 'US', 'country', 'state') AS level, * FROM records WHERE date IS NOT NULL
