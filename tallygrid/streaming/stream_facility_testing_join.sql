-- uses: facility_weeks, testing_days
SELECT
    provider_number, week_ending, provider_state, residents_total_confirmed, count(date)::INT AS testing_days,
    coalesce(sum(total_test_results_increase), 0)::BIGINT AS tests,
    CASE WHEN tests > 0 THEN sum(positive_increase) / tests END AS positivity
FROM facility_weeks
LEFT JOIN (
    FROM testing_days
    WHERE level = 'state' AND positive_increase IS NOT NULL AND total_test_results_increase IS NOT NULL
) ON region = provider_state AND date BETWEEN week_ending - 6 AND week_ending
GROUP BY provider_number, week_ending, provider_state, residents_total_confirmed
