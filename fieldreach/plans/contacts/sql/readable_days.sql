-- Every date text of the log, and the day that it stands for.
WITH texts AS (SELECT contact_date AS raw FROM contact_log UNION SELECT ptp_date FROM contact_log),
parsed AS (
    SELECT raw, trim(raw, ' ') AS text, CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(text[:10], '%Y-%m-%d')
        WHEN regexp_full_match(text, '\d\d-[A-Za-z]{3}-\d{4}') THEN try_strptime(text, '%d-%b-%Y')
        WHEN regexp_full_match(text, '(0\d|1[0-2])/\d\d/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
        WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%d/%m/%Y')
    END::DATE AS day
    FROM texts
)
SELECT raw, day FROM parsed WHERE day >= DATE '1900-01-01'
