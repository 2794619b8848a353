-- Each logged account's newest row whose disposition the dialer did not set.
SELECT application_id, contact_id, contact_day, coalesce(disposition, 'No Feedback') AS disposition
FROM ($timed_contacts) AS contacts
WHERE application_id IS NOT NULL
    AND (contacts.disposition IS NULL OR contacts.disposition NOT IN ('Connected', 'Missed'))
QUALIFY row_number() OVER (
    PARTITION BY application_id
    ORDER BY contact_day DESC NULLS LAST, contact_second DESC NULLS LAST, contact_id
) = 1
