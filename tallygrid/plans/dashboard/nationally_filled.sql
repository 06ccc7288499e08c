-- Every region and day with cases or mobility, with gaps in the other feeds filled from the country's row.
-- uses: combined_country_daily
SELECT
    level, region, date,
    counted.* EXCLUDE (level, region, date), moved.* EXCLUDE (level, region, date),
    coalesce(labor.unemp_rate, country.unemp_rate) AS unemp_rate,
    coalesce(homes.rent_index, country.rent_index) AS rent_index,
    coalesce(homes.home_value, country.home_value) AS home_value,
    coalesce(census.area_sqmi, country.area_sqmi) AS area_sqmi,
    coalesce(census.white, country.white) AS white,
    coalesce(census.income_per_cap, country.income_per_cap) AS income_per_cap,
    coalesce(census.poverty, country.poverty) AS poverty,
    coalesce(census.child_poverty, country.child_poverty) AS child_poverty,
    coalesce(census.service, country.service) AS service,
    coalesce(census.production, country.production) AS production,
    coalesce(census.dem_gop_diff_16, country.dem_gop_diff_16) AS dem_gop_diff_16,
    coalesce(census.fb_filter_bubble, country.fb_filter_bubble) AS fb_filter_bubble
FROM case_panels AS counted
FULL JOIN mobility_panels AS moved USING (level, region, date)
LEFT JOIN employment_panels AS labor USING (level, region, date)
LEFT JOIN housing_panels AS homes USING (level, region, date)
LEFT JOIN demographic_profiles AS census USING (level, region)
LEFT JOIN combined_country_daily AS country USING (date)
