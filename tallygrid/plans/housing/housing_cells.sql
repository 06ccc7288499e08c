-- Every non-null month cell of the housing feeds.
SELECT
    row_no, feed, zip, state_code_fips * 1000 + municipal_code_fips AS county_fips,
    last_day(strptime(header, 'm%Y_%m')) AS month_end, figure
FROM housing_indexes UNPIVOT (figure FOR header IN (COLUMNS('^m[0-9]{4}_[0-9]{2}$')))
