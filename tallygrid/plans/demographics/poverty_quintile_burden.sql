-- uses: case_panels
WITH quintiles AS (
    SELECT id, (1 + 5 * (row_number() OVER (ORDER BY poverty, id) - 1) // count(*) OVER ())::INT AS quintile
    FROM county_demographics WHERE poverty IS NOT NULL
)
SELECT
    quintile, date, count(*) AS counties, sum(population)::BIGINT AS population,
    1e5 * sum(cases) / sum(population) AS cases_per_100k,
    1e5 * sum(deaths) / sum(population) AS deaths_per_100k,
    1e5 * sum(new_cases) / sum(population) AS new_cases_per_100k
FROM case_panels JOIN quintiles ON id = try_cast(region AS BIGINT)
WHERE level = 'county' AND population > 0 AND cases IS NOT NULL AND deaths IS NOT NULL
GROUP BY quintile, date
