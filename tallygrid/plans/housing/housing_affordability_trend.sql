-- uses: county_housing_months
SELECT
    present.fips, present.month_end,
    present.home_value / nullif(12 * present.rent_index, 0) AS price_to_rent,
    12 * present.rent_index / nullif(income_per_cap, 0) AS rent_to_income,
    present.rent_index / nullif(earlier.rent_index, 0) - 1 AS rent_change,
    present.home_value / nullif(earlier.home_value, 0) - 1 AS value_change
FROM county_housing_months AS present
LEFT JOIN county_housing_months AS earlier
    ON earlier.fips = present.fips AND earlier.month_end = last_day(present.month_end - INTERVAL 1 YEAR)
LEFT JOIN county_demographics ON id = present.fips
WHERE year(present.month_end) = 2020
