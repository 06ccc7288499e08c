WITH fields AS (SELECT line_no, [trim(field) FOR field IN string_split(line, '|')] AS f FROM employment_lines),
judged AS (
    SELECT
        *,
        CASE
            WHEN NOT starts_with(f[1], 'CN') THEN 'skipped'
            WHEN len(f) <> 9
                OR NOT regexp_full_match(f[2] || '|' || f[3], '[0-9]+\|[0-9]+')
                OR NOT regexp_full_match(f[5], '(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{2}(\(p\))?')
                OR NOT regexp_full_match(replace(concat_ws('|', f[6], f[7], f[8], ''), ',', ''), '(-?[0-9]*\|){3}')
                OR NOT regexp_full_match(f[9], '-?([0-9]+(\.[0-9]+)?)?') THEN 'malformed'
            WHEN f[9] IN ('', '-') THEN 'no_rate'
        END AS flaw
    FROM fields
),
records AS (
    SELECT
        line_no, f[2] || f[3] AS fips, try_strptime('20' || f[5][5:6] || f[5][1:3], '%Y%b')::DATE AS month,
        f[5] LIKE '%(p)' AS preliminary,
        coalesce(try_cast(replace(f[6], ',', '') AS BIGINT), 0) AS labor_force,
        coalesce(try_cast(replace(f[7], ',', '') AS BIGINT), 0) AS employed,
        coalesce(try_cast(replace(f[8], ',', '') AS BIGINT), 0) AS unemployed,
        try_cast(f[9] AS DOUBLE) AS unemp_rate
    FROM judged WHERE flaw IS NULL OR flaw = 'no_rate'
)
SELECT
    line_no,
    coalesce(flaw, if(line_no < max(line_no) OVER (PARTITION BY flaw, fips, month), 'replaced', 'accepted')) AS status,
    records.* EXCLUDE (line_no)
FROM judged LEFT JOIN records USING (line_no)
