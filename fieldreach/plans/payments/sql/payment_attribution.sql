SELECT payment_id, application_no, paid_on, amount,
    count(DISTINCT contact_id) OVER (PARTITION BY payment_id) AS candidates,
    contact_id, feedback_type, agent_emp_id, (paid_on - contact_day)::INTEGER AS days_to_pay
FROM ($cycle_payments)
LEFT JOIN ($timed_contacts) ON application_id = application_no
    AND feedback_type IN ('Call', 'Visit') AND disposition IS DISTINCT FROM 'Missed'
    AND contact_day BETWEEN paid_on - 7 AND paid_on
QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY contact_day DESC, contact_second DESC NULLS LAST, contact_id
) = 1
