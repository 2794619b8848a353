-- The counts of every account that occurs in the log.
SELECT application_id,
    count(*) FILTER (feedback_type = 'Call') AS call_intensity,
    count(*) FILTER (feedback_type = 'Visit') AS visit_intensity,
    (call_intensity + visit_intensity > 0)::INTEGER AS total_coverage,
    count(*) FILTER (disposition = 'Connected') AS dialer_contact,
    count(*) FILTER (dialed) AS dialer_intensity,
    count(*) FILTER (yesterday AND feedback_type = 'Call' AND dialed) AS click_to_ftd_calls,
    count(*) FILTER (yesterday AND feedback_type = 'Call') AS total_ftd_calls,
    count(*) FILTER (yesterday AND feedback_type = 'Visit') AS ftd_visits
FROM (
    SELECT *, contact_day = DATE '2025-02-04' AS yesterday, disposition IN ('Connected', 'Missed') AS dialed
    FROM ($timed_contacts)
)
WHERE application_id IS NOT NULL
GROUP BY application_id
