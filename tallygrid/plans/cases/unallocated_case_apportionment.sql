-- uses: count_cells, county_case_rates
WITH pools AS (
    SELECT state, date, arg_max_null(total, row_no) AS unassigned
    FROM count_cells WHERE feed = 'cases' AND county_fips = 0 GROUP BY ALL
),
quotas AS (
    SELECT
        county_fips, date, state, total AS cases, greatest(coalesce(unassigned, 0), 0) AS pool,
        (pool * population) // sum(population) OVER (PARTITION BY state, date) AS whole,
        (pool * population) % sum(population) OVER (PARTITION BY state, date) AS remainder
    FROM county_case_rates LEFT JOIN pools USING (state, date)
    WHERE state IS NOT NULL
),
queued AS (
    SELECT
        *, row_number() OVER (PARTITION BY state, date ORDER BY remainder DESC, county_fips) AS place,
        pool - sum(whole) OVER (PARTITION BY state, date) AS left_over
    FROM quotas
)
SELECT
    county_fips, date, state, cases, (whole + if(place <= left_over, 1, 0))::BIGINT AS allocated,
    cases + allocated AS adjusted_cases
FROM queued
