-- uses: case_panels, mobility_panels, employment_panels, housing_panels, demographic_profiles
SELECT * EXCLUDE (level, region, state, county_name, labor_force, employed, unemployed)
FROM case_panels
LEFT JOIN mobility_panels USING (level, region, date)
LEFT JOIN employment_panels USING (level, region, date)
LEFT JOIN housing_panels USING (level, region, date)
LEFT JOIN demographic_profiles USING (level, region)
WHERE level = 'country'
