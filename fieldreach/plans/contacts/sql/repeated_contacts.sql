SELECT application_id, count(*) AS logged_rows,
    count(DISTINCT [contact_date, contact_time, feedback_type, disposition, agent_emp_id]) AS true_contacts,
    logged_rows - count(DISTINCT contact_id) AS resent_rows,
    count(DISTINCT contact_id) - true_contacts AS double_entries
FROM contact_log
WHERE application_id IS NOT NULL AND feedback_type IN ('Call', 'Visit')
GROUP BY application_id
HAVING logged_rows > true_contacts
