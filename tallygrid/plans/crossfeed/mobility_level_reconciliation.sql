-- uses: mobility_panels, first_population
WITH panels AS (SELECT level, region, date, workplaces_percent_change_from_baseline AS workplaces FROM mobility_panels),
members AS (
    SELECT county_codes.state, date, workplaces, population
    FROM panels JOIN county_codes ON printf('%05d', fips) = region JOIN first_population ON county_fips = fips
    WHERE level = 'county' AND workplaces IS NOT NULL AND population > 0
)
SELECT
    region AS state, panels.date, panels.workplaces AS published, count(population) AS counties,
    coalesce(sum(population), 0)::BIGINT AS covered_population,
    sum(population * members.workplaces) / sum(population) AS county_mean, published - county_mean AS gap
FROM panels LEFT JOIN members ON members.state = region AND members.date = panels.date
WHERE level = 'state'
GROUP BY region, panels.date, panels.workplaces
