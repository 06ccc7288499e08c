-- uses: case_release_ingest
WITH changes AS (
    SELECT *, cases - lag(cases) OVER (PARTITION BY county_fips, date ORDER BY release_date) AS revision
    FROM case_release_ingest WHERE cases IS NOT NULL
)
SELECT
    county_fips, date, (row_number() OVER releases)::INT AS version, cases, revision,
    release_date AS valid_from, lead(release_date) OVER releases AS valid_to
FROM changes
WHERE revision IS DISTINCT FROM 0
WINDOW releases AS (PARTITION BY county_fips, date ORDER BY release_date)
