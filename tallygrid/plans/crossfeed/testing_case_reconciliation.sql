-- uses: testing_days, case_panels
SELECT
    level, region, date, positive, cases, positive - cases AS difference,
    difference / nullif(cases, 0) AS relative_difference,
    CASE
        WHEN counted.date IS NULL THEN 'testing_only'
        WHEN tested.date IS NULL THEN 'cases_only'
        WHEN difference IS NULL THEN 'unknown'
        WHEN difference = 0 THEN 'equal'
        ELSE 'different'
    END AS status
FROM testing_days AS tested
FULL JOIN (FROM case_panels WHERE level <> 'county') AS counted USING (level, region, date)
