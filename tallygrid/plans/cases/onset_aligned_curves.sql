-- uses: county_case_rates
WITH aligned AS (
    SELECT *, (date - min(date) FILTER (total >= 100) OVER (PARTITION BY county_fips))::INT AS days_since_onset
    FROM county_case_rates WHERE total IS NOT NULL
)
SELECT
    days_since_onset, count(*) AS counties, 1e5 * sum(total) / sum(population) AS pooled_per_100k,
    median(total_per_100k) AS median_per_100k
FROM aligned
WHERE days_since_onset >= 0
GROUP BY days_since_onset
