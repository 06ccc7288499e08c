-- Every mobility report with its date, if that is readable, and the mean of its measures.
SELECT
    *,
    if(regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(report_date AS DATE), NULL) AS date,
    list_avg([*COLUMNS('_percent_change_from_baseline$')]) AS overall_index
FROM mobility_reports
