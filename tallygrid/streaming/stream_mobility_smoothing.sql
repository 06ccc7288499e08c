-- uses: place_days
SELECT
    sub_region_1, sub_region_2, date, overall_index,
    CASE
        WHEN count(*) OVER recent < 7 THEN coalesce(overall_index, 0)
        WHEN count(overall_index) OVER recent = 7 THEN avg(overall_index) OVER recent
        ELSE 0
    END AS overall_pct_change
FROM place_days
WHERE date >= DATE '2020-02-15'
WINDOW recent AS (PARTITION BY sub_region_1, sub_region_2 ORDER BY date ROWS 6 PRECEDING)
