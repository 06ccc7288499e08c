-- uses: nationally_filled, case_panels, demographic_profiles
SELECT region AS state, * EXCLUDE (level, region, state, county_name)
FROM nationally_filled
SEMI JOIN case_panels USING (level, region, date)
SEMI JOIN demographic_profiles USING (level, region)
WHERE level = 'state'
