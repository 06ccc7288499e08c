WITH wanted AS (
    SELECT
        state_name, if(state_name IN ('Ashkerrin', 'North Tessimor'), 1, 0) AS wanted_version,
        'health/2020 Wellness Survey ' || state_name || ' Data - v1_' AS stem
    FROM state_codes
),
listed AS (
    SELECT path, try_cast(regexp_extract(path, '([0-9]+)\.xlsx$', 1) AS INT) AS version FROM landed_files
)
SELECT
    state_name, wanted_version, count(path) AS files, max(version) AS newest_version,
    max(path) FILTER (version = wanted_version) AS chosen_path,
    coalesce(newest_version > wanted_version, false) AS newer_available
FROM wanted LEFT JOIN listed ON path = stem || version || '.xlsx'
GROUP BY state_name, wanted_version
