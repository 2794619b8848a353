WITH calls AS (
    SELECT application_id, contact_ts, disposition,
        contact_ts - lag(contact_ts) OVER (PARTITION BY application_id ORDER BY contact_ts) AS silence
    FROM ($timed_contacts)
    WHERE feedback_type = 'Call' AND application_id IS NOT NULL AND contact_ts IS NOT NULL
),
numbered AS (
    SELECT *, sum(if(silence > INTERVAL 30 MINUTE, 1, 0))
        OVER (PARTITION BY application_id ORDER BY contact_ts) AS burst
    FROM calls
)
SELECT application_id, min(contact_ts) AS first_ts, max(contact_ts) AS last_ts, count(*) AS calls,
    count(*) FILTER (disposition = 'Connected') AS connected
FROM numbered
GROUP BY application_id, burst
HAVING count(*) >= 3
