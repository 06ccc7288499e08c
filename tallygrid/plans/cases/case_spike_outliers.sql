-- uses: county_case_changes
SELECT
    county_fips, date, increment,
    median(increment::DOUBLE) OVER nearby AS local_median, mad(increment::DOUBLE) OVER nearby AS local_mad
FROM county_case_changes
WINDOW nearby AS (PARTITION BY county_fips ORDER BY date ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
QUALIFY count(increment) OVER nearby >= 8 AND abs(increment - local_median) > 6 * greatest(local_mad, 1)
