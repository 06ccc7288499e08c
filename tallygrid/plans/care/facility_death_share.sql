-- uses: case_panels
WITH reports AS (
    SELECT *, arg_max(provider_state, report_no) OVER (PARTITION BY provider_number) AS home
    FROM facility_reports WHERE provider_number IS NOT NULL AND week_ending IS NOT NULL
),
figures AS (
    SELECT region, date, deaths, provider_number, max(residents_total_deaths) AS figure
    FROM (FROM case_panels WHERE level = 'state' AND date IN (SELECT week_ending FROM reports))
    LEFT JOIN reports ON home = region AND week_ending <= date
    GROUP BY ALL
)
SELECT
    region AS state, date AS week_ending, count(figure) AS facilities,
    coalesce(sum(figure), 0)::BIGINT AS resident_deaths, deaths AS state_deaths,
    CASE WHEN deaths > 0 THEN resident_deaths / deaths END AS resident_share
FROM figures
GROUP BY region, date, deaths
