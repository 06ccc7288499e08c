-- uses: place_reports
WITH arrivals AS (
    SELECT
        date, (min(received_at)::DATE - date)::INT AS delay_days,
        cume_dist() OVER (PARTITION BY date ORDER BY delay_days) AS share_known
    FROM place_reports GROUP BY sub_region_1, sub_region_2, date
)
SELECT date, delay_days, count(*) AS places, share_known FROM arrivals GROUP BY ALL
