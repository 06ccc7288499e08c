-- uses: county_totals, first_population
WITH attributes AS (
    SELECT id AS county_fips, attribute, figure
    FROM county_demographics UNPIVOT (figure FOR attribute IN (
        area_sqmi, white, income_per_cap, poverty, child_poverty, service, production, dem_gop_diff_16, fb_filter_bubble
    ))
),
pairs AS (
    SELECT feed, date AS month_end, attribute, total / population AS rate, figure
    FROM county_totals JOIN first_population USING (county_fips) JOIN attributes USING (county_fips)
    WHERE date = last_day(date) AND total IS NOT NULL AND population > 0
),
ranks AS (
    SELECT
        *, (rank() OVER by_rate + count(*) OVER by_rate) / 2 AS x,
        (rank() OVER by_figure + count(*) OVER by_figure) / 2 AS y
    FROM pairs
    WINDOW
        by_rate AS (PARTITION BY feed, month_end, attribute ORDER BY rate),
        by_figure AS (PARTITION BY feed, month_end, attribute ORDER BY figure)
)
SELECT
    feed, month_end, attribute, count(*) AS counties,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
FROM ranks
GROUP BY ALL
