-- Every field below the header of a landed CSV file, unquoted and with its column's title.
WITH records AS (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (
        SELECT path, regexp_extract_all(ltrim(try(decode(content)), chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM landed_files WHERE path LIKE '%.csv'
    )
),
quoted AS (
    SELECT path, record_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS field_no
    FROM (SELECT *, regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1) AS cells FROM records)
),
fields AS (SELECT *, if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell) AS field FROM quoted)
SELECT body.path, body.record_no, head.field AS title, nullif(body.field, '') AS field
FROM fields AS body
JOIN fields AS head ON head.path = body.path AND head.field_no = body.field_no AND head.record_no = 0
WHERE body.record_no > 0
