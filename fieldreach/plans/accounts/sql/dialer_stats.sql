SELECT application_no,
    (count(contact_id) > 0)::INTEGER AS dialer_coverage,
    count(*) FILTER (disposition = 'Connected') AS dialer_contact,
    count(contact_id) AS dialer_intensity
FROM loan_accounts
LEFT JOIN contact_log ON application_id = application_no AND disposition IN ('Connected', 'Missed')
GROUP BY application_no
