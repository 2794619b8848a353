WITH lines AS (
    SELECT 'Zone Level' AS title, line_no, to_json(report) AS line FROM ($report_zone) AS report
    UNION ALL SELECT 'Zone and Bucket Level', line_no, to_json(report) FROM ($report_zone_bucket) AS report
)
SELECT cells.*, (line ->> 'zone_name') ILIKE '%total%' AS highlighted
FROM ($line_cells) AS cells JOIN lines USING (title, line_no)
