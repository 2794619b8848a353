WITH lines AS (
    SELECT 'report_bucket_zone' AS query_name, to_json(r) AS line FROM ($report_bucket_zone) AS r
    UNION ALL SELECT 'report_zone', to_json(r) FROM ($report_zone) AS r
    UNION ALL SELECT 'report_zone_bucket', to_json(r) FROM ($report_zone_bucket) AS r
    UNION ALL SELECT 'report_state_bucket', to_json(r) FROM ($report_state_bucket) AS r
    UNION ALL SELECT 'report_call_intensity', to_json(r) FROM ($report_call_intensity) AS r
    UNION ALL SELECT 'report_visit_intensity', to_json(r) FROM ($report_visit_intensity) AS r
    UNION ALL SELECT 'report_officer', to_json(r) FROM ($report_officer) AS r
    UNION ALL SELECT 'report_disposition', to_json(r) FROM ($report_disposition) AS r
    UNION ALL SELECT 'account_table', to_json(r) FROM ($contact_coverage) AS r
),
cells AS (
    SELECT query_name, (line ->> 'line_no')::BIGINT AS line_no, line ->> 'application_no' AS application_no,
        measure_name, (line ->> measure_name)::DOUBLE AS measure_value
    FROM (
        SELECT *, unnest([
            'total_ftd_calls_pct', 'ftd_visits_pct', 'call_intensity', 'visit_intensity', 'call_coverage_pct',
            'east_pct', 'north_1_pct', 'north_2_pct', 'south_pct', 'west_1_pct', 'west_2_pct', 'total_pct'
        ]) AS measure_name
        FROM lines
    )
),
scaled AS (
    SELECT *, median(measure_value) OVER sheet_column AS median_value,
        min(measure_value) OVER sheet_column AS lowest, max(measure_value) OVER sheet_column AS highest
    FROM cells
    WHERE measure_value IS NOT NULL
    WINDOW sheet_column AS (PARTITION BY query_name, measure_name)
)
SELECT * EXCLUDE (lowest, highest), CASE
    WHEN lowest = highest THEN NULL
    WHEN measure_value = median_value THEN 0.5
    WHEN measure_value < median_value THEN 0.5 * (measure_value - lowest) / (median_value - lowest)
    ELSE 0.5 + 0.5 * (measure_value - median_value) / (highest - median_value)
END AS heat
FROM scaled
