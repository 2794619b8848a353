-- The true counts behind the estimate of accounts reached.
WITH reached AS (
    SELECT DISTINCT contact_day, unnest([feedback_type, 'Any']) AS channel, application_id FROM ($timed_contacts)
    WHERE feedback_type IN ('Call', 'Visit') AND application_id IS NOT NULL AND contact_day IS NOT NULL
)
SELECT contact_day, channel, count(*) AS day_accounts, (
    SELECT count(DISTINCT application_id) FROM reached AS earlier
    WHERE earlier.channel = reached.channel AND earlier.contact_day <= reached.contact_day
) AS accounts_to_date
FROM reached
GROUP BY contact_day, channel
