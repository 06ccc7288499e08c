-- uses: employment_report_ingest
WITH months AS (SELECT * FROM employment_report_ingest WHERE status = 'accepted' AND month >= DATE '2020-01-01'),
calendar AS (
    SELECT fips, unnest(generate_series(min(month), max(month), INTERVAL 1 DAY))::DATE AS date FROM months GROUP BY fips
),
counties AS (
    SELECT
        c.fips AS region, c.date, coalesce((c.date - a.month) / nullif(b.month - a.month, 0), 0) AS progress,
        a.labor_force + (b.labor_force - a.labor_force) * progress AS labor_force,
        a.employed + (b.employed - a.employed) * progress AS employed,
        a.unemployed + (b.unemployed - a.unemployed) * progress AS unemployed,
        a.unemp_rate + (b.unemp_rate - a.unemp_rate) * progress AS unemp_rate
    FROM calendar AS c
    ASOF JOIN months AS a ON a.fips = c.fips AND a.month <= c.date
    ASOF JOIN months AS b ON b.fips = c.fips AND b.month >= c.date
),
members AS (
    SELECT 'state' AS level, coalesce(state, '') AS area, counties.*
    FROM counties LEFT JOIN county_codes ON fips = try_cast(region AS BIGINT)
    UNION ALL SELECT 'country', 'US', * FROM counties
)
SELECT 'county' AS level, * EXCLUDE (progress) FROM counties
UNION ALL
SELECT
    level, area, date, sum(labor_force), sum(employed), sum(unemployed),
    100 * sum(unemployed) / nullif(sum(labor_force), 0)
FROM members GROUP BY level, area, date
