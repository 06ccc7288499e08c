-- uses: county_case_changes
SELECT
    county_fips, date AS week_ending, weekly_cases,
    CASE WHEN lag(weekly_cases) OVER weeks > 0 THEN weekly_cases / lag(weekly_cases) OVER weeks - 1 END AS growth,
    CASE WHEN lag(total) OVER weeks > 0 AND weekly_cases > 0 THEN 7 * ln(2) / ln(total / lag(total) OVER weeks) END
        AS doubling_days
FROM county_case_changes
WHERE dayname(date) = 'Sunday'
WINDOW weeks AS (PARTITION BY county_fips ORDER BY date)
