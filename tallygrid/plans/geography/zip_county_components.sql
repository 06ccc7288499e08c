-- uses: county_neighbors
WITH RECURSIVE reach AS (
    SELECT DISTINCT fips, fips AS reached FROM zip_counties
    UNION
    SELECT reach.fips, link.neighbor FROM reach JOIN county_neighbors AS link ON link.fips = reach.reached
),
members AS (SELECT fips, min(reached) AS area_id FROM reach GROUP BY fips),
areas AS (
    SELECT area_id, count(DISTINCT fips) AS area_counties, count(DISTINCT zip) AS area_zips
    FROM members JOIN zip_counties USING (fips)
    GROUP BY area_id
)
SELECT fips, area_id, area_counties, area_zips FROM members JOIN areas USING (area_id)
