-- uses: testing_days, first_population
WITH published AS (
    SELECT
        *, positive_increase / nullif(total_test_results_increase, 0) AS daily_frac_positive,
        positive / nullif(total_test_results, 0) AS frac_positive
    FROM testing_days
),
shares AS (
    SELECT *, population / nullif(sum(population) OVER (PARTITION BY state), 0) AS pop_frac FROM first_population
)
FROM published
UNION ALL BY NAME
SELECT 'county' AS level, printf('%05d', county_fips) AS region, date, daily_frac_positive, frac_positive, pop_frac
FROM shares JOIN published ON published.level = 'state' AND published.region = shares.state
WHERE county_fips > 0 AND county_fips <> 6000
