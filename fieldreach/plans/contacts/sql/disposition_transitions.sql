WITH steps AS (
    SELECT lag(disposition) OVER account AS from_disposition, disposition AS to_disposition,
        date_diff('second', lag(contact_ts) OVER account, contact_ts) AS seconds
    FROM (
        SELECT DISTINCT contact_id, application_id, contact_ts, disposition FROM ($timed_contacts)
        WHERE application_id IS NOT NULL AND contact_ts IS NOT NULL AND disposition NOT IN ('Connected', 'Missed')
    )
    WINDOW account AS (PARTITION BY application_id ORDER BY contact_ts, contact_id)
)
SELECT from_disposition, to_disposition, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_disposition) AS transition_share,
    avg(seconds) / 3600 AS mean_hours
FROM steps
WHERE from_disposition IS NOT NULL
GROUP BY from_disposition, to_disposition
