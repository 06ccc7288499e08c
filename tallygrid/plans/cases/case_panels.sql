-- uses: county_totals, first_population
WITH counties AS (
    SELECT
        'county' AS level, printf('%05d', c.county_fips) AS region, c.date, c.state, c.county_name,
        c.total AS cases, d.total AS deaths, p.population
    FROM county_totals AS c
    JOIN first_population AS p USING (county_fips)
    LEFT JOIN county_totals AS d
        ON d.feed = 'deaths' AND d.county_fips = c.county_fips AND d.state_fips = c.state_fips AND d.date = c.date
    WHERE c.feed = 'cases' AND c.date >= DATE '2020-02-15'
),
residents AS (
    SELECT state, coalesce(sum(population), 0)::BIGINT AS population
    FROM first_population WHERE state IS NOT NULL GROUP BY state
),
states AS (
    SELECT
        'state' AS level, state AS region, date,
        coalesce(sum(cases), 0)::BIGINT AS cases, coalesce(sum(deaths), 0)::BIGINT AS deaths, residents.population
    FROM counties JOIN residents USING (state)
    GROUP BY state, date, residents.population
),
country AS (
    SELECT
        'country' AS level, 'US' AS region, date, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths,
        (SELECT sum(population) FROM residents)::BIGINT AS population
    FROM states GROUP BY date
),
changes AS (
    SELECT *, cases - lag(cases, 1, 0) OVER days AS more_cases, deaths - lag(deaths, 1, 0) OVER days AS more_deaths
    FROM (FROM counties UNION ALL BY NAME FROM states UNION ALL BY NAME FROM country)
    WINDOW days AS (PARTITION BY level, region ORDER BY date)
),
smoothed AS (
    SELECT
        * EXCLUDE (more_cases, more_deaths),
        CASE WHEN count(more_cases) OVER recent = 7 AND (level = 'country' OR sum(more_cases) OVER recent > 0)
            THEN avg(more_cases) OVER recent ELSE 0 END AS new_cases,
        CASE WHEN count(more_deaths) OVER recent = 7 AND (level = 'country' OR sum(more_deaths) OVER recent > 0)
            THEN avg(more_deaths) OVER recent ELSE 0 END AS new_deaths
    FROM changes
    WINDOW recent AS (PARTITION BY level, region ORDER BY date ROWS 6 PRECEDING)
)
SELECT
    *,
    if(population > 0, 1e5 * cases / population, 0) AS cases_per_100k,
    if(population > 0, 1e5 * deaths / population, 0) AS deaths_per_100k,
    if(population > 0, 1e5 * new_cases / population, 0) AS new_cases_per_100k,
    if(population > 0, 1e5 * new_deaths / population, 0) AS new_deaths_per_100k
FROM smoothed
