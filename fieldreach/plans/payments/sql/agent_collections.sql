SELECT agent_emp_id, feedback_type, count(*) AS payments, count(DISTINCT application_no) AS paying_accounts,
    sum(amount) AS collected, avg(days_to_pay) AS mean_days_to_pay
FROM ($payment_attribution)
GROUP BY agent_emp_id, feedback_type
