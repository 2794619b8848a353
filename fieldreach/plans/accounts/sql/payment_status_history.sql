WITH stated AS (
    SELECT application_no, DATE '2025-02-05' AS day, false AS is_update, 0 AS row_no, paid_emi_count FROM loan_accounts
    UNION ALL
    SELECT application_no, export_day, true, row_no, paid_emi_count FROM ($load_account_updates)
    WHERE outcome = 'accepted' AND paid_emi_count IS NOT NULL
),
daily AS (
    SELECT application_no, day, if(paid_emi_count = 0, 'Unpaid', 'Paid') AS status FROM stated
    QUALIFY row_number() OVER (PARTITION BY application_no, day ORDER BY is_update DESC, row_no DESC) = 1
),
ended AS (
    SELECT *, (
        SELECT min(later.day) FROM daily AS later
        WHERE later.application_no = daily.application_no AND later.day > daily.day AND later.status <> daily.status
    ) AS valid_to
    FROM daily
)
SELECT application_no, min(day) AS valid_from, valid_to, status FROM ended GROUP BY ALL
