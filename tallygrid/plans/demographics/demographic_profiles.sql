WITH cells AS (
    SELECT
        id, state, total_pop, attribute, if(attribute = 'dem_gop_diff_16', -figure, figure) AS figure,
        attribute IN ('area_sqmi', 'fb_filter_bubble') AS summed
    FROM county_demographics UNPIVOT INCLUDE NULLS (figure FOR attribute IN (
        area_sqmi, white, income_per_cap, poverty, child_poverty, service, production, dem_gop_diff_16, fb_filter_bubble
    ))
),
members AS (
    SELECT unnest(['state', 'country']) AS level, unnest([state, 'US']) AS region, * FROM cells WHERE state IS NOT NULL
),
profiles AS (
    SELECT
        'county' AS level, printf('%05d', id) AS region, attribute, if(summed OR total_pop <> 0, figure, NULL) AS figure
    FROM cells
    UNION ALL
    SELECT
        level, region, attribute,
        if(summed, coalesce(sum(figure), 0), coalesce(sum(figure * total_pop), 0) / nullif(sum(total_pop), 0))
    FROM members GROUP BY level, region, attribute, summed
),
filled AS (
    SELECT own.level, own.region, attribute, coalesce(own.figure, country.figure) AS figure
    FROM profiles AS own LEFT JOIN (FROM profiles WHERE level = 'country') AS country USING (attribute)
)
FROM filled PIVOT (max(figure) FOR attribute IN (
    'area_sqmi', 'white', 'income_per_cap', 'poverty', 'child_poverty', 'service', 'production',
    'dem_gop_diff_16', 'fb_filter_bubble'
))
