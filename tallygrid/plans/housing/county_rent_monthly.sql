-- uses: housing_cells
SELECT
    fips, month_end, avg(figure) AS rent_index, min(figure) AS lowest_rent, max(figure) AS highest_rent,
    count(DISTINCT zip) AS zips
FROM housing_cells JOIN zip_counties USING (zip)
WHERE feed = 'rent'
GROUP BY fips, month_end
