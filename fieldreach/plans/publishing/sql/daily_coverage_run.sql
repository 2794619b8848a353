SELECT 'Monthly Collection Coverage Feb-2025' AS book, * FROM (
    SELECT 1 AS sheet_no, 'report_bucket_zone' AS query_name, count(*) AS row_count FROM ($report_bucket_zone)
    UNION ALL SELECT 2, 'report_zone', count(*) FROM ($report_zone)
    UNION ALL SELECT 3, 'report_zone_bucket', count(*) FROM ($report_zone_bucket)
    UNION ALL SELECT 4, 'report_state_bucket', count(*) FROM ($report_state_bucket)
    UNION ALL SELECT 5, 'report_call_intensity', count(*) FROM ($report_call_intensity)
    UNION ALL SELECT 6, 'report_visit_intensity', count(*) FROM ($report_visit_intensity)
    UNION ALL SELECT 7, 'report_officer', count(*) FROM ($report_officer)
    UNION ALL SELECT 8, 'report_disposition', count(*) FROM ($report_disposition)
    UNION ALL SELECT 9, 'account_table', count(*) FROM loan_accounts
)
UNION ALL SELECT 'Zero and One Call Intensity Feb-2025', 1, 'extract_call_01', count(*) FROM ($extract_call_01)
UNION ALL
SELECT 'Zero and One Visit Intensity Feb-2025', 1, 'extract_visit_01', count(*) FROM ($extract_visit_01)
