-- uses: case_panels, mobility_panels, employment_panels, housing_panels
WITH counted AS (
    SELECT
        region AS fips, max(date) FILTER (cases IS NOT NULL) AS cases_date, arg_max(cases, date) AS cases,
        arg_max(new_cases_per_100k, date) FILTER (cases IS NOT NULL) AS new_cases_per_100k
    FROM case_panels WHERE level = 'county' GROUP BY region
),
moved AS (
    SELECT region AS fips, max(date) AS mobility_date, arg_max_null(overall_pct_change, date) AS overall_pct_change
    FROM mobility_panels WHERE level = 'county' GROUP BY region
),
labor AS (
    SELECT region AS fips, max(date) AS employment_date, arg_max_null(unemp_rate, date) AS unemp_rate
    FROM employment_panels WHERE level = 'county' GROUP BY region
),
homes AS (
    SELECT
        region AS fips, max(date) AS housing_date,
        arg_max_null(rent_index, date) AS rent_index, arg_max_null(home_value, date) AS home_value
    FROM housing_panels WHERE level = 'county' GROUP BY region
)
FROM counted FULL JOIN moved USING (fips) FULL JOIN labor USING (fips) FULL JOIN homes USING (fips)
