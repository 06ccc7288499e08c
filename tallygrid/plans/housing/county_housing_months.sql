-- Rent and home value for each county and month that has either.
-- uses: housing_cells, county_rent_monthly
WITH home_values AS (
    SELECT county_fips AS fips, month_end, figure AS home_value
    FROM housing_cells
    WHERE county_fips IS NOT NULL AND row_no IN (
        SELECT max(row_no) FROM housing_indexes WHERE feed = 'home_value'
        GROUP BY state_code_fips * 1000 + municipal_code_fips
    )
)
SELECT fips, month_end, rent_index, home_value FROM county_rent_monthly FULL JOIN home_values USING (fips, month_end)
