SELECT isodow(contact_ts)::INTEGER AS weekday_no, hour(contact_ts)::INTEGER AS hour_no, count(*) AS attempts,
    count(*) FILTER (disposition = 'Connected') AS connected,
    connected / attempts AS connect_rate,
    count(DISTINCT application_id) FILTER (disposition = 'Connected') AS accounts_reached
FROM ($timed_contacts)
WHERE disposition IN ('Connected', 'Missed') AND contact_ts IS NOT NULL
GROUP BY weekday_no, hour_no
