-- uses: county_totals
SELECT
    c.state, d.date, count(*) AS counties, sum(d.total)::BIGINT AS deaths, sum(c.total)::BIGINT AS earlier_cases,
    CASE WHEN earlier_cases > 0 THEN deaths / earlier_cases END AS fatality_ratio
FROM county_totals AS c
JOIN county_totals AS d ON d.county_fips = c.county_fips AND d.date = c.date + 14
WHERE c.feed = 'cases' AND d.feed = 'deaths' AND c.state IS NOT NULL AND c.total IS NOT NULL AND d.total IS NOT NULL
GROUP BY c.state, d.date
