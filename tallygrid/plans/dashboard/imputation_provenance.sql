-- uses: combined_county_daily, mobility_panels, employment_panels, housing_panels
WITH cells AS (
    SELECT
        date,
        unnest(['overall_pct_change', 'unemp_rate', 'rent_index', 'home_value']) AS measure,
        unnest([moved.overall_pct_change, labor.unemp_rate, homes.rent_index, homes.home_value]) AS own,
        unnest([shown.overall_pct_change, shown.unemp_rate, shown.rent_index, shown.home_value]) AS published
    FROM (SELECT 'county' AS level, fips AS region, * FROM combined_county_daily) AS shown
    LEFT JOIN mobility_panels AS moved USING (level, region, date)
    LEFT JOIN employment_panels AS labor USING (level, region, date)
    LEFT JOIN housing_panels AS homes USING (level, region, date)
)
SELECT
    date, measure, count(*) AS county_rows, count(own) AS own_rows,
    count(published) FILTER (own IS NULL) AS filled_rows, count(*) FILTER (published IS NULL) AS missing_rows,
    filled_rows / county_rows AS filled_share
FROM cells
GROUP BY date, measure
