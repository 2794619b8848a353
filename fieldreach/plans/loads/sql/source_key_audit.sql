WITH sources AS (
    SELECT unnest(['contact_log', 'allocations', 'risk_scrub', 'delinquency_base', 'staff_roster']) AS source_name
),
found AS (
    SELECT source_name, key, count(*) AS entries FROM (
        SELECT 'contact_log' AS source_name, application_id AS key FROM contact_log
        UNION ALL SELECT 'allocations', application_no FROM allocations
        UNION ALL SELECT 'risk_scrub', loan_acc_no FROM risk_scrub
        UNION ALL SELECT 'delinquency_base', application_no FROM delinquency_base
        UNION ALL SELECT 'staff_roster', employee_id FROM staff_roster
    ) GROUP BY ALL
),
expected AS (
    SELECT unnest(['contact_log', 'allocations', 'risk_scrub', 'delinquency_base']) AS source_name,
        application_no AS key
    FROM loan_accounts
    UNION SELECT 'staff_roster', officer_emp_id FROM allocations WHERE officer_emp_id IS NOT NULL
),
compared AS (
    SELECT source_name, found.key AS found_key, expected.key AS expected_key, entries
    FROM found FULL JOIN expected USING (source_name, key)
)
SELECT source_name,
    coalesce(sum(entries), 0)::BIGINT AS row_count,
    coalesce(sum(entries) FILTER (found_key IS NULL), 0)::BIGINT AS null_keys,
    count(found_key) AS distinct_keys,
    count(found_key) FILTER (entries > 1) AS repeated_keys,
    coalesce(max(entries) FILTER (found_key IS NOT NULL), 0) AS max_rows_per_key,
    count(found_key) FILTER (expected_key IS NULL) AS unknown_keys,
    count(expected_key) FILTER (found_key IS NULL) AS missing_keys
FROM sources LEFT JOIN compared USING (source_name)
GROUP BY source_name
