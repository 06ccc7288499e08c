-- The three final tables in one.
-- uses: combined_county_daily, combined_state_daily, combined_country_daily
SELECT 'county' AS level, 'CountyData' AS table_name, fips AS region, * FROM combined_county_daily
UNION ALL BY NAME
SELECT 'state' AS level, 'StateData' AS table_name, state AS region, * FROM combined_state_daily
UNION ALL BY NAME
SELECT 'country' AS level, 'CountryData' AS table_name, 'US' AS region, * FROM combined_country_daily
