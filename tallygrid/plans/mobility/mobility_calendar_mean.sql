-- uses: place_days
WITH means AS (
    SELECT
        sub_region_1, sub_region_2, date, overall_index,
        (count(overall_index) OVER recent)::INT AS days_used, avg(overall_index) OVER recent AS weekly_mean
    FROM place_days
    WINDOW recent AS (PARTITION BY sub_region_1, sub_region_2 ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT today.*, today.weekly_mean - earlier.weekly_mean AS week_change
FROM means AS today
LEFT JOIN means AS earlier ON earlier.sub_region_1 = today.sub_region_1
    AND earlier.sub_region_2 = today.sub_region_2 AND earlier.date = today.date - 7
