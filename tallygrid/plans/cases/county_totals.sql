-- The cells of each real county's last row per feed.
-- uses: count_cells
SELECT *
FROM count_cells
WHERE row_no IN (
    SELECT max(row_no) FROM county_counts WHERE county_fips > 0 AND county_fips <> 6000 GROUP BY feed, county_fips
)
