-- uses: county_case_changes
SELECT
    county_fips, date_trunc('month', date)::DATE AS month, count(*)::INT AS points,
    if(min(weekly_cases) = max(weekly_cases), 0, regr_slope(ln(weekly_cases), day(date))) AS daily_growth,
    regr_intercept(ln(weekly_cases), day(date)) AS intercept,
    if(min(weekly_cases) = max(weekly_cases), NULL, regr_r2(ln(weekly_cases), day(date))) AS r_squared
FROM county_case_changes
WHERE weekly_cases > 0
GROUP BY ALL
HAVING count(*) >= 10
