-- uses: hospital_panels
WITH estimates AS (
    SELECT level, state AS region, date, COLUMNS('^beds_|^icu_') FROM hospital_panels WHERE state IS NOT NULL
),
known AS (
    SELECT region, date, measure, avg(figure) AS figure
    FROM estimates UNPIVOT (figure FOR measure IN (beds_total, beds_occupied, beds_epidemic, icu_occupied))
    GROUP BY ALL
),
calendar AS (
    SELECT *, unnest(['beds_total', 'beds_occupied', 'beds_epidemic', 'icu_occupied']) AS measure
    FROM (
        SELECT level, region, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM estimates GROUP BY level, region
    )
),
filled AS (
    SELECT c.*, a.figure + coalesce((b.figure - a.figure) * (c.date - a.date) / (b.date - a.date), 0) AS figure
    FROM calendar AS c
    ASOF LEFT JOIN known AS a ON a.region = c.region AND a.measure = c.measure AND a.date <= c.date
    ASOF LEFT JOIN known AS b ON b.region = c.region AND b.measure = c.measure AND b.date > c.date
),
days AS (
    SELECT
        level, region, date,
        max(figure) FILTER (measure = 'beds_total') AS beds_total,
        max(figure) FILTER (measure = 'beds_occupied') AS beds_occupied,
        max(figure) FILTER (measure = 'beds_epidemic') AS beds_epidemic,
        max(figure) FILTER (measure = 'icu_occupied') AS icu_occupied,
        (region, date) IN (SELECT (region, date) FROM estimates) AS reported,
        beds_occupied / nullif(beds_total, 0) AS occupancy,
        beds_epidemic / nullif(beds_occupied, 0) AS epidemic_share
    FROM filled GROUP BY level, region, date
)
SELECT *, CASE WHEN count(occupancy) OVER recent = 7 THEN avg(occupancy) OVER recent END AS weekly_occupancy
FROM days
WINDOW recent AS (PARTITION BY region ORDER BY date ROWS 6 PRECEDING)
