WITH lines AS (
    SELECT 'Bucket and Zone Level' AS title, line_no, to_json(r) AS line FROM ($report_bucket_zone) AS r
    UNION ALL SELECT 'Zone Level', line_no, to_json(r) FROM ($report_zone) AS r
    UNION ALL SELECT 'Zone and Bucket Level', line_no, to_json(r) FROM ($report_zone_bucket) AS r
    UNION ALL SELECT 'State Level', line_no, to_json(r) FROM ($report_state_bucket) AS r
    UNION ALL SELECT 'Call Intensity Lvl Zero & One', line_no, to_json(r) FROM ($report_call_intensity) AS r
    UNION ALL SELECT 'Visit Intensity Lvl Zero & One', line_no, to_json(r) FROM ($report_visit_intensity) AS r
    UNION ALL SELECT 'Allocated Officer Level', line_no, to_json(r) FROM ($report_officer) AS r
    UNION ALL SELECT 'Disposition Report', line_no, to_json(r) FROM ($report_disposition) AS r
)
SELECT title AS sheet_name, line_no, header,
    if(number_value IS NULL, coalesce(text_value, '-'), NULL) AS text_value, number_value
FROM ($line_cells)
