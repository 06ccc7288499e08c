-- uses: county_totals
WITH closing AS (
    SELECT county_fips, state, strftime(date, '%Y-%m') AS period, arg_max(total, date) AS total
    FROM county_totals WHERE feed = 'cases' GROUP BY ALL
),
months AS (
    SELECT *, total - coalesce(lag(total IGNORE NULLS) OVER (PARTITION BY county_fips ORDER BY period), 0) AS cases
    FROM closing
)
SELECT
    printf('%05d', county_fips) AS fips, coalesce(nullif(any_value(state), ''), 'unknown') AS state,
    max(cases) FILTER (period = '2020-01') AS cases_2020_01,
    max(cases) FILTER (period = '2020-02') AS cases_2020_02,
    max(cases) FILTER (period = '2020-03') AS cases_2020_03,
    max(cases) FILTER (period = '2020-04') AS cases_2020_04,
    max(cases) FILTER (period = '2020-05') AS cases_2020_05,
    max(cases) FILTER (period = '2020-06') AS cases_2020_06,
    max(cases) FILTER (period = '2020-07') AS cases_2020_07
FROM months
GROUP BY county_fips
