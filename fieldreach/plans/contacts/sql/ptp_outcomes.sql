WITH promises AS (
    SELECT application_id, contact_day, ptp_day, last_payment_date, count(DISTINCT contact_id) AS contacts
    FROM ($timed_contacts) JOIN loan_accounts ON application_no = application_id
    WHERE ptp_day >= contact_day AND ptp_day <> DATE '1970-01-01'
    GROUP BY ALL
)
SELECT application_id, contact_day, ptp_day, contacts,
    CASE WHEN last_payment_date BETWEEN contact_day AND ptp_day THEN 'kept'
        WHEN EXISTS (
            SELECT 1 FROM promises AS later
            WHERE later.application_id = promise.application_id AND later.ptp_day > promise.ptp_day
                AND later.contact_day > promise.contact_day AND later.contact_day <= promise.ptp_day
        ) THEN 'renewed'
        WHEN ptp_day >= DATE '2025-02-05' THEN 'open'
        ELSE 'broken' END AS outcome
FROM promises AS promise
