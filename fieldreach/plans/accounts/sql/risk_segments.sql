WITH codes AS (
    SELECT * FROM risk_scrub QUALIFY row_number() OVER (PARTITION BY loan_acc_no ORDER BY row_no) = 1
)
SELECT application_no,
    CASE WHEN prediction LIKE '%L%' THEN 'Low'
        WHEN prediction LIKE '%M%' THEN 'Medium'
        WHEN prediction LIKE '%H%' THEN 'High'
        ELSE 'No Segment Found' END AS risk_segment_1,
    nullif(regexp_extract(prediction, '[LMH][0-9]'), '') AS risk_segment_2
FROM loan_accounts LEFT JOIN codes ON loan_acc_no = application_no
