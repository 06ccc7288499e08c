-- uses: mobility_panels, case_panels
SELECT
    moved.region AS fips, lag_days, count(*) AS pairs,
    CASE WHEN count(*) >= 30 AND count(DISTINCT overall_pct_change) > 1 AND count(DISTINCT new_cases) > 1
        THEN corr(overall_pct_change, new_cases) END AS correlation
FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS lag_days FROM mobility_panels WHERE level = 'county') AS moved
JOIN case_panels AS counted
    ON counted.level = 'county' AND counted.region = moved.region AND counted.date = moved.date + lag_days
GROUP BY ALL
