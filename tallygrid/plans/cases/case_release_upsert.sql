-- uses: case_release_ingest
SELECT
    county_fips, date, arg_max_null(state, release_date) AS state, arg_max(cases, release_date) AS cases,
    min(release_date) AS first_release, max(release_date) AS last_release
FROM case_release_ingest
WHERE cases IS NOT NULL
GROUP BY county_fips, date
