WITH lines AS (
    SELECT * FROM (
        SELECT 'Zone Level' AS title, * FROM ($report_zone)
        UNION ALL BY NAME SELECT 'Zone and Bucket Level' AS title, * FROM ($report_zone_bucket)
    )
    QUALIFY line_no < count(*) OVER (PARTITION BY title)
)
SELECT title, line_no, measure_name, zone_name, measure_value,
    (measure_value - min(measure_value) OVER measure)
        / nullif(max(measure_value) OVER measure - min(measure_value) OVER measure, 0) AS heat
FROM lines UNPIVOT (measure_value FOR measure_name IN (
    total_ftd_calls_pct, ftd_visits_pct, call_intensity, visit_intensity, call_coverage_pct, total_coverage_pct
))
WINDOW measure AS (PARTITION BY title, measure_name)
