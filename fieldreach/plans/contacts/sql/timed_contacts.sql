-- The contact log with its dates and times read.
SELECT log.*, contact.day AS contact_day, promise.day AS ptp_day,
    CASE WHEN regexp_full_match(trim(contact_time, ' '), '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
        THEN epoch(try_cast(trim(contact_time, ' ') AS TIME))::INTEGER END AS contact_second,
    contact_day + to_seconds(contact_second) AS contact_ts
FROM contact_log AS log
LEFT JOIN ($readable_days) AS contact ON contact.raw = log.contact_date
LEFT JOIN ($readable_days) AS promise ON promise.raw = log.ptp_date
