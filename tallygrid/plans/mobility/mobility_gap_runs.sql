-- uses: place_days
WITH usable AS (SELECT sub_region_1, sub_region_2, date FROM place_days WHERE overall_index IS NOT NULL),
unusable AS (
    SELECT
        sub_region_1, sub_region_2,
        unnest(generate_series(min(date), (SELECT max(date) FROM usable), INTERVAL 1 DAY))::DATE AS date
    FROM usable GROUP BY sub_region_1, sub_region_2
    EXCEPT FROM usable
),
runs AS (
    SELECT *, date - (row_number() OVER (PARTITION BY sub_region_1, sub_region_2 ORDER BY date))::INT AS run
    FROM unusable
)
SELECT
    sub_region_1, sub_region_2, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS gap_days,
    max(date) = (SELECT max(date) FROM usable) AS ongoing
FROM runs
GROUP BY sub_region_1, sub_region_2, run
