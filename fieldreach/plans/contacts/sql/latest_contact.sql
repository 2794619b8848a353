WITH newest AS (
    SELECT * FROM ($timed_contacts)
    WHERE application_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY application_id
        ORDER BY contact_day DESC NULLS LAST, contact_second DESC NULLS LAST, contact_id
    ) = 1
)
SELECT application_id, contact_id, contact_day,
    CASE WHEN customer_name = '' THEN '' ELSE array_to_string([
        CASE WHEN NOT regexp_full_match(customer_name[i], '\p{L}') THEN customer_name[i]
            WHEN i > 1 AND regexp_full_match(customer_name[i - 1], '\p{L}') THEN lower(customer_name[i])
            ELSE upper(customer_name[i]) END
        FOR i IN generate_series(1, length(customer_name))
    ], '') END AS customer_name,
    feedback_type, ptp_day
FROM newest
