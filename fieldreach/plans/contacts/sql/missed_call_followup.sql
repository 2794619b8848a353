WITH contacts AS (
    SELECT DISTINCT contact_id, application_id, contact_ts, feedback_type, disposition FROM ($timed_contacts)
    WHERE application_id IS NOT NULL AND contact_ts IS NOT NULL
),
followups AS (
    SELECT application_id, contact_ts, min(contact_id) AS contact_id FROM contacts
    WHERE feedback_type = 'Visit' OR disposition = 'Connected'
    GROUP BY ALL
),
paired AS (
    SELECT miss.*, followup.contact_id AS next_id, date_diff('second', miss.contact_ts, followup.contact_ts) AS wait
    FROM (SELECT * FROM contacts WHERE disposition = 'Missed') AS miss
    ASOF LEFT JOIN followups AS followup
        ON followup.application_id = miss.application_id AND miss.contact_ts < followup.contact_ts
)
SELECT contact_id, application_id, contact_ts AS missed_ts,
    if(wait <= 72 * 3600, next_id, NULL) AS followup_id, if(wait <= 72 * 3600, wait, NULL) AS wait_seconds
FROM paired
