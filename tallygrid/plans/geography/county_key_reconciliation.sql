WITH mentions AS (
    SELECT 'codes' AS origin, fips AS county_fips, state FROM county_codes
    UNION ALL SELECT 'population', county_fips, state FROM county_population
    UNION ALL SELECT 'census', id, state FROM county_demographics
    UNION ALL SELECT 'zips', fips, NULL FROM zip_counties
    UNION ALL SELECT feed, county_fips, state FROM county_counts WHERE feed IN ('cases', 'deaths')
)
SELECT
    county_fips,
    count(*) FILTER (origin = 'codes') AS code_rows,
    count(*) FILTER (origin = 'population') AS population_rows,
    count(*) FILTER (origin = 'census') AS demographic_rows,
    count(*) FILTER (origin = 'zips') AS zip_rows,
    count(*) FILTER (origin = 'cases') AS case_rows,
    count(*) FILTER (origin = 'deaths') AS death_rows,
    count(DISTINCT state) AS states,
    zip_rows >= 1 AND code_rows = 1 AND population_rows = 1 AND demographic_rows = 1
        AND case_rows = 1 AND death_rows = 1 AND states = 1 AS consistent
FROM mentions
WHERE county_fips > 0 AND county_fips <> 6000
GROUP BY county_fips
