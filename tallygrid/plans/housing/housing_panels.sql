-- uses: county_housing_months, first_population
WITH months AS (SELECT * FROM county_housing_months WHERE year(month_end) = 2020),
known AS (FROM months UNPIVOT (figure FOR measure IN (rent_index, home_value))),
calendar AS (
    SELECT *, unnest(['rent_index', 'home_value']) AS measure
    FROM (
        SELECT fips, unnest(generate_series(min(month_end), max(month_end), INTERVAL 1 DAY))::DATE AS date
        FROM months GROUP BY fips
    )
),
filled AS (
    SELECT
        c.*,
        a.figure + coalesce((b.figure - a.figure) * (c.date - a.month_end) / (b.month_end - a.month_end), 0) AS figure
    FROM calendar AS c
    ASOF LEFT JOIN known AS a ON a.fips = c.fips AND a.measure = c.measure AND a.month_end <= c.date
    ASOF LEFT JOIN known AS b ON b.fips = c.fips AND b.measure = c.measure AND b.month_end > c.date
),
counties AS (
    SELECT
        fips, date,
        max(figure) FILTER (measure = 'rent_index') AS rent_index,
        max(figure) FILTER (measure = 'home_value') AS home_value
    FROM filled GROUP BY fips, date
),
members AS (
    SELECT unnest(['state', 'country']) AS level, unnest([county_codes.state, 'US']) AS region, counties.*, population
    FROM counties JOIN county_codes USING (fips) JOIN first_population ON county_fips = fips
)
SELECT 'county' AS level, printf('%05d', fips) AS region, date, rent_index, home_value FROM counties
UNION ALL
SELECT
    level, region, date,
    sum(population * rent_index) / nullif(sum(population) FILTER (rent_index IS NOT NULL), 0),
    sum(population * home_value) / nullif(sum(population) FILTER (home_value IS NOT NULL), 0)
FROM members
GROUP BY level, region, date
HAVING count(rent_index) > 0 AND count(home_value) > 0
