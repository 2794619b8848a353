SELECT CASE WHEN coalesce(trim(application_id, ' '), '') = '' THEN 'no_account'
        WHEN contact_day IS NULL THEN 'bad_date'
        WHEN contact_day > DATE '2025-02-05' THEN 'future_date'
        WHEN feedback_type IS NULL OR feedback_type NOT IN ('Call', 'Visit') THEN 'other_channel'
        ELSE 'accepted' END AS outcome,
    contact_day, count(*) AS row_count, count(DISTINCT contact_id) AS contacts,
    count(DISTINCT application_id) AS accounts
FROM ($timed_contacts)
GROUP BY ALL
