-- The latest report per county place and date.
-- uses: place_reports
SELECT *, workplaces_percent_change_from_baseline AS workplaces
FROM place_reports
QUALIFY row_number() OVER (PARTITION BY sub_region_1, sub_region_2, date ORDER BY report_no DESC) = 1
