WITH statuses AS (
    SELECT application_no, if(paid_emi_count = 0, 'Unpaid', 'Paid') AS base_status,
        EXISTS (
            SELECT 1 FROM delinquency_base AS overdue
            WHERE overdue.application_no = loan_accounts.application_no AND pending_emi_count = 0
        ) AS caught_up
    FROM loan_accounts
)
SELECT application_no, base_status, if(caught_up, 'Paid', base_status) AS status,
    status <> base_status AS overridden
FROM statuses
