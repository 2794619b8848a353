WITH days AS (
    SELECT agent_emp_id, contact_day,
        count(*) FILTER (feedback_type = 'Call') AS calls,
        count(*) FILTER (feedback_type = 'Visit') AS visits,
        count(DISTINCT application_id) AS accounts,
        count(DISTINCT application_id) FILTER (officer_emp_id = agent_emp_id) AS own_accounts
    FROM ($timed_contacts) LEFT JOIN ($first_allocations) ON application_no = application_id
    WHERE feedback_type IN ('Call', 'Visit') AND agent_emp_id IS NOT NULL AND contact_day IS NOT NULL
    GROUP BY agent_emp_id, contact_day
)
SELECT *, (
    SELECT sum(calls + visits) FROM days AS week
    WHERE week.agent_emp_id = days.agent_emp_id AND days.contact_day - week.contact_day BETWEEN 0 AND 6
)::BIGINT AS contacts_7d
FROM days
