SELECT contact_day, zone_name,
    count(*) FILTER (feedback_type = 'Call') AS calls,
    count(*) FILTER (feedback_type = 'Call' AND disposition IN ('Connected', 'Missed')) AS dialer_calls,
    count(*) FILTER (feedback_type = 'Visit') AS visits
FROM ($timed_contacts) LEFT JOIN loan_accounts ON application_no = application_id
WHERE feedback_type IN ('Call', 'Visit') AND contact_day IS NOT NULL
GROUP BY contact_day, zone_name
