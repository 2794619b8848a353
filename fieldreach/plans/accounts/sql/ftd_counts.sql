SELECT application_no,
    count(*) FILTER (feedback_type = 'Call' AND disposition IN ('Connected', 'Missed')) AS click_to_ftd_calls,
    count(*) FILTER (feedback_type = 'Call') AS total_ftd_calls,
    count(*) FILTER (feedback_type = 'Visit') AS ftd_visits
FROM loan_accounts
LEFT JOIN ($timed_contacts) ON application_id = application_no AND contact_day = DATE '2025-02-04'
GROUP BY application_no
