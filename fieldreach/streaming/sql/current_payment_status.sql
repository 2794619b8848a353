WITH newest AS (
    SELECT * FROM ($load_account_updates)
    WHERE outcome = 'accepted' AND paid_emi_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_no ORDER BY export_day DESC, row_no DESC) = 1
),
stated AS (
    SELECT application_no, coalesce(newest.paid_emi_count, base.paid_emi_count) AS paid_emi_count, export_day
    FROM loan_accounts AS base FULL JOIN newest USING (application_no)
)
SELECT *, if(paid_emi_count = 0 AND NOT EXISTS (
    SELECT 1 FROM delinquency_base AS overdue
    WHERE overdue.application_no = stated.application_no AND pending_emi_count = 0
), 'Unpaid', 'Paid') AS status
FROM stated
