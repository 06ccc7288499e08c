-- Each county code's first listing in the population table.
SELECT county_fips, state, population
FROM county_population
QUALIFY row_number() OVER (PARTITION BY county_fips ORDER BY row_no) = 1
