WITH entered AS (
    SELECT source_name, entered_as, count(*) AS row_count FROM (
        SELECT 'contact_log' AS source_name, application_id AS entered_as FROM contact_log
        UNION ALL SELECT 'allocations', application_no FROM allocations
        UNION ALL SELECT 'risk_scrub', loan_acc_no FROM risk_scrub
        UNION ALL SELECT 'delinquency_base', application_no FROM delinquency_base
    )
    WHERE entered_as NOT IN (SELECT application_no FROM loan_accounts)
    GROUP BY ALL
)
SELECT source_name, entered_as, min(application_no) AS application_no, row_count
FROM entered JOIN loan_accounts ON upper(trim(entered_as, ' ')) = upper(trim(application_no, ' '))
GROUP BY source_name, entered_as, row_count
HAVING count(*) = 1
