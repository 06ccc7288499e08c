-- uses: county_case_changes
WITH incidence AS (SELECT county_fips, date, if(increment < 0, 0, increment) AS cases FROM county_case_changes),
pressures AS (
    SELECT
        *,
        (lag(cases, 1) OVER days + 2 * lag(cases, 2) OVER days + 3 * lag(cases, 3) OVER days
            + 4 * lag(cases, 4) OVER days
            + 3 * lag(cases, 5) OVER days + 2 * lag(cases, 6) OVER days + lag(cases, 7) OVER days) / 16 AS pressure
    FROM incidence
    WINDOW days AS (PARTITION BY county_fips ORDER BY date)
)
SELECT
    county_fips, date, (sum(cases) OVER recent)::BIGINT AS week_cases, sum(pressure) OVER recent AS week_pressure,
    week_cases / nullif(week_pressure, 0) AS reproduction_number
FROM pressures
WINDOW recent AS (PARTITION BY county_fips ORDER BY date ROWS 6 PRECEDING)
QUALIFY count(cases) OVER (PARTITION BY county_fips ORDER BY date ROWS 13 PRECEDING) = 14
