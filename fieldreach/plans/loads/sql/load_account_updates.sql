WITH cells AS (
    SELECT *, right(file_name, 11) AS day_text, nullif(trim(dpd_bucket, ' '), '') AS bucket,
        nullif(trim(paid_emi_count, ' '), '') AS paid, replace(nullif(trim(opening_pos, ' '), ''), ',', '') AS amount
    FROM account_updates
),
checked AS (
    SELECT *,
        regexp_full_match(bucket, '[0-9]{1,9}(\.0)?') AS bucket_ok,
        regexp_full_match(paid, '[0-9]{1,9}(\.0)?') AS paid_ok,
        regexp_full_match(amount, '-?[0-9]{1,15}(\.[0-9]+)?') AS amount_ok,
        CASE WHEN regexp_full_match(day_text, '\d\d-[A-Za-z]{3}-\d{4}') AND right(day_text, 4) >= '1900'
            THEN try_strptime(day_text, '%d-%b-%Y')::DATE END AS export_day
    FROM cells
)
SELECT row_no, export_day, application_no, nbfc,
    if(bucket_ok, bucket, NULL)::INTEGER AS dpd_bucket,
    if(amount_ok, amount, NULL)::DOUBLE AS opening_pos,
    if(paid_ok, paid, NULL)::INTEGER AS paid_emi_count,
    city, state_name, zone_name,
    CASE WHEN export_day IS NULL THEN 'bad_file'
        WHEN coalesce(trim(application_no, ' '), '') = '' THEN 'no_account'
        WHEN NOT (bucket_ok AND amount_ok AND paid_ok) THEN 'bad_number'
        ELSE 'accepted' END AS outcome
FROM checked
