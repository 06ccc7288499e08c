WITH homes AS (
    SELECT
        coalesce(max(residents_total_confirmed), 0) AS cases, coalesce(max(residents_total_deaths), 0) AS deaths,
        arg_max(provider_zip, report_no) AS zip
    FROM facility_reports WHERE provider_number IS NOT NULL GROUP BY provider_number
),
listings AS (SELECT *, 1 / count(*) OVER (PARTITION BY zip) AS weight FROM (SELECT DISTINCT * FROM zip_counties))
SELECT
    coalesce(fips, 0) AS fips, sum(coalesce(weight, 1)) AS facilities,
    sum(coalesce(weight, 1) * cases) AS resident_cases, sum(coalesce(weight, 1) * deaths) AS resident_deaths
FROM homes LEFT JOIN listings USING (zip)
GROUP BY ALL
