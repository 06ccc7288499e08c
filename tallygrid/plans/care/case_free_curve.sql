-- uses: case_free_spells
WITH risk_sets AS (
    SELECT week_ending, count(*) AS at_risk, count(*) FILTER (event AND ends_on = week_ending) AS first_cases
    FROM (SELECT DISTINCT ends_on AS week_ending FROM case_free_spells)
    JOIN case_free_spells ON starts_on < week_ending AND week_ending <= ends_on
    GROUP BY week_ending
)
SELECT *, product(1 - first_cases / at_risk) OVER (ORDER BY week_ending) AS survival FROM risk_sets
