WITH reversals AS (SELECT reverses_id AS payment_id, min(payments.payment_id) AS first_id FROM payments GROUP BY 1)
SELECT payment_id, application_no, paid_on, amount, pay_mode,
    CASE WHEN reverses_id IS NOT NULL THEN 'reversal'
        WHEN first_id IS NOT NULL THEN 'reversed'
        WHEN coalesce(trim(application_no, ' '), '') = '' THEN 'no_account'
        WHEN paid_on IS NULL OR paid_on > DATE '2025-02-05' THEN 'bad_date'
        WHEN amount IS NULL OR NOT isfinite(amount) OR amount <= 0 THEN 'bad_amount'
        ELSE 'accepted' END AS outcome,
    if(outcome = 'reversed', first_id, NULL) AS reversed_by
FROM (SELECT DISTINCT * FROM payments) LEFT JOIN reversals USING (payment_id)
