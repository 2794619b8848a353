SELECT payment_id, application_no, paid_on, amount
FROM ($load_payments)
WHERE outcome = 'accepted' AND paid_on >= DATE '2025-01-06'
