-- The ordered pairs of different counties that share a postal code.
SELECT DISTINCT own.fips, other.fips AS neighbor
FROM zip_counties AS own
JOIN zip_counties AS other ON own.zip = other.zip AND own.fips <> other.fips
