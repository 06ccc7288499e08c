-- uses: first_population
SELECT
    county_fips, state, population, listings,
    CASE WHEN state IS NOT NULL THEN coalesce(sum(population) OVER (PARTITION BY state), 0) END::BIGINT
        AS state_population,
    (SELECT coalesce(sum(population), 0) FROM first_population WHERE state IS NOT NULL)::BIGINT AS country_population,
    population / nullif(state_population, 0) AS state_share,
    population / nullif((SELECT sum(population) FROM first_population WHERE state IS NOT NULL), 0) AS country_share
FROM first_population
JOIN (SELECT county_fips, count(*) AS listings FROM county_population GROUP BY ALL) USING (county_fips)
