-- Every day cell of the wide case and death feeds.
SELECT row_no, feed, county_fips, county_name, state, state_fips, strptime(header, 'd%m_%d_%y')::DATE AS date, total
FROM county_counts UNPIVOT INCLUDE NULLS (total FOR header IN (COLUMNS('^d[0-9]+_[0-9]+_[0-9]+$')))
