-- uses: county_case_changes
WITH reported AS (
    SELECT
        *, lag(total) OVER (PARTITION BY county_fips ORDER BY date) AS previous,
        min(date) FILTER (total > 0) OVER (PARTITION BY county_fips) AS first_positive
    FROM county_case_changes WHERE total IS NOT NULL
),
updates AS (
    SELECT
        county_fips, date AS update_date, (date - lag(date) OVER days)::INT AS span_days,
        total - lag(total) OVER days AS growth
    FROM reported
    WHERE date = first_positive OR (date > first_positive AND total <> previous)
    WINDOW days AS (PARTITION BY county_fips ORDER BY date)
)
SELECT
    county_fips, update_date - unnest(range(span_days))::INT AS date, update_date, span_days,
    growth / span_days AS spread_cases
FROM updates
