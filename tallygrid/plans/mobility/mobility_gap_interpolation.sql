-- uses: place_days
WITH calendar AS (
    SELECT sub_region_1, sub_region_2, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM place_days GROUP BY sub_region_1, sub_region_2
),
cells AS (
    SELECT sub_region_1, sub_region_2, date, report_no IS NOT NULL AS reported, measure, figure
    FROM (FROM calendar LEFT JOIN place_days USING (sub_region_1, sub_region_2, date))
    UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS('_percent_change_from_baseline$')))
),
known AS (SELECT * FROM cells WHERE figure IS NOT NULL),
filled AS (
    SELECT
        c.sub_region_1, c.sub_region_2, c.date, c.reported, c.measure,
        a.figure + coalesce((b.figure - a.figure) * (c.date - a.date) / (b.date - a.date), 0) AS figure
    FROM cells AS c
    ASOF LEFT JOIN known AS a ON a.sub_region_1 = c.sub_region_1 AND a.sub_region_2 = c.sub_region_2
        AND a.measure = c.measure AND a.date <= c.date
    ASOF LEFT JOIN known AS b ON b.sub_region_1 = c.sub_region_1 AND b.sub_region_2 = c.sub_region_2
        AND b.measure = c.measure AND b.date > c.date
)
SELECT
    sub_region_1, sub_region_2, date, reported,
    max(figure) FILTER (measure LIKE 'retail%') AS retail_and_recreation_percent_change_from_baseline,
    max(figure) FILTER (measure LIKE 'grocery%') AS grocery_and_pharmacy_percent_change_from_baseline,
    max(figure) FILTER (measure LIKE 'parks%') AS parks_percent_change_from_baseline,
    max(figure) FILTER (measure LIKE 'transit%') AS transit_stations_percent_change_from_baseline,
    max(figure) FILTER (measure LIKE 'workplaces%') AS workplaces_percent_change_from_baseline,
    max(figure) FILTER (measure LIKE 'residential%') AS residential_percent_change_from_baseline
FROM filled
GROUP BY ALL
