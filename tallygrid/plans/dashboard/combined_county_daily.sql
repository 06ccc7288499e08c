-- uses: nationally_filled
SELECT
    region AS fips,
    * EXCLUDE (level, region) REPLACE (
        coalesce(overall_pct_change, avg(overall_pct_change) OVER (PARTITION BY region), 0) AS overall_pct_change
    )
FROM nationally_filled
WHERE level = 'county'
