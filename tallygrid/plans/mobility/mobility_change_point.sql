-- uses: place_days
WITH cuts AS (
    SELECT
        sub_region_1, sub_region_2, date AS change_date,
        count(*) OVER earlier AS reports_before, count(*) OVER later AS reports_after,
        avg(workplaces) OVER earlier AS mean_before, avg(workplaces) OVER later AS mean_after,
        reports_before * var_pop(workplaces) OVER earlier + reports_after * var_pop(workplaces) OVER later AS squares
    FROM place_days
    WHERE workplaces IS NOT NULL
    WINDOW
        days AS (PARTITION BY sub_region_1, sub_region_2 ORDER BY date),
        earlier AS (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (days ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT
    sub_region_1, sub_region_2, (reports_before + reports_after)::INT AS reports, change_date, mean_before, mean_after
FROM cuts
WHERE reports_before >= 7 AND reports_after >= 7
QUALIFY row_number() OVER (PARTITION BY sub_region_1, sub_region_2 ORDER BY round(squares, 7), change_date) = 1
