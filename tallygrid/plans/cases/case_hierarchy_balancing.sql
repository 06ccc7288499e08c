-- uses: case_panels
-- Each sum is a constraint with a Lagrange multiplier. A row moves by its population times the multiplier of its
-- parent's sum less that of its own, and the multipliers follow from the constraints.
WITH figures AS (
    UNPIVOT (
        SELECT level, region, date, state, greatest(population, 1)::DOUBLE AS w, new_cases, new_deaths FROM case_panels
    ) ON new_cases, new_deaths INTO NAME measure VALUE y
),
state_gaps AS (
    SELECT s.region, s.date, s.measure, s.y, s.w, s.y - sum(c.y) AS gap, s.w + sum(c.w) AS both_w
    FROM figures AS s
    JOIN figures AS c ON c.state = s.region AND c.date = s.date AND c.measure = s.measure
    WHERE s.level = 'state' AND c.level = 'county'
    GROUP BY s.region, s.date, s.measure, s.y, s.w
),
national AS (
    SELECT date, measure, (n.y - sum(s.y - s.w * gap / both_w)) / (n.w + sum(s.w - s.w * s.w / both_w)) AS pull
    FROM figures AS n JOIN state_gaps AS s USING (date, measure)
    WHERE n.level = 'country'
    GROUP BY date, measure, n.y, n.w
),
per_state AS (
    SELECT region, date, measure, (gap + w * pull) / both_w AS pull FROM state_gaps JOIN national USING (date, measure)
),
balanced AS (
    SELECT
        f.*,
        y + w * CASE level
            WHEN 'country' THEN -n.pull WHEN 'state' THEN n.pull - s.pull ELSE coalesce(s.pull, 0)
        END AS x
    FROM figures AS f
    LEFT JOIN national AS n ON n.date = f.date AND n.measure = f.measure
    LEFT JOIN per_state AS s
        ON s.region = if(level = 'county', f.state, f.region) AND s.date = f.date AND s.measure = f.measure
)
SELECT
    level, region, date,
    max(y) FILTER (measure = 'new_cases') AS new_cases, max(y) FILTER (measure = 'new_deaths') AS new_deaths,
    max(x) FILTER (measure = 'new_cases') AS balanced_cases, max(x) FILTER (measure = 'new_deaths') AS balanced_deaths
FROM balanced
GROUP BY ALL
