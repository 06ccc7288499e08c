-- uses: case_panels, testing_days, hospital_panels, mobility_panels
WITH weeks AS (FROM case_panels WHERE level = 'state' AND dayname(date) = 'Sunday'),
tested AS (
    SELECT weeks.region, weeks.date, sum(total_test_results_increase) AS tests, sum(positive_increase) AS positives
    FROM weeks JOIN testing_days AS days
        ON days.level = 'state' AND days.region = weeks.region AND days.date BETWEEN weeks.date - 6 AND weeks.date
    WHERE positive_increase IS NOT NULL AND total_test_results_increase IS NOT NULL
    GROUP BY ALL
),
bedded AS (
    SELECT weeks.region, weeks.date, sum(beds_occupied) AS occupied, sum(beds_total) AS beds
    FROM weeks JOIN (SELECT DISTINCT * FROM hospital_panels) AS days
        ON days.state = weeks.region AND days.date BETWEEN weeks.date - 6 AND weeks.date
    WHERE beds_occupied IS NOT NULL AND beds_total IS NOT NULL
    GROUP BY ALL
)
SELECT
    region AS state, date AS week_ending, new_cases_per_100k, tests::BIGINT AS tests,
    CASE WHEN tests > 0 THEN positives / tests END AS positivity,
    CASE WHEN beds > 0 THEN occupied / beds END AS bed_occupancy, overall_pct_change
FROM weeks
LEFT JOIN tested USING (region, date)
LEFT JOIN bedded USING (region, date)
LEFT JOIN mobility_panels USING (level, region, date)
