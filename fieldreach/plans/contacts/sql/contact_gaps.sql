WITH days AS (
    SELECT application_id, contact_day,
        contact_day - lag(contact_day) OVER account AS gap,
        contact_day - row_number() OVER account::INTEGER AS streak
    FROM (
        SELECT DISTINCT application_id, contact_day FROM ($timed_contacts)
        WHERE feedback_type IN ('Call', 'Visit') AND contact_day <= DATE '2025-02-05'
    )
    WINDOW account AS (PARTITION BY application_id ORDER BY contact_day)
)
SELECT application_no, count(contact_day) AS days_contacted, min(contact_day) AS first_day,
    max(contact_day) AS last_day, (DATE '2025-02-05' - last_day)::INTEGER AS days_since_last,
    max(gap)::INTEGER AS longest_gap, coalesce(max(streak_length), 0)::INTEGER AS longest_streak
FROM loan_accounts
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY application_id, streak) AS streak_length FROM days)
    ON application_id = application_no
GROUP BY application_no
