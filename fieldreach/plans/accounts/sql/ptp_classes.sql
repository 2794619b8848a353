SELECT application_no, ptp_day AS ptp_date,
    CASE WHEN paid_emi_count IS DISTINCT FROM 0 OR ptp_day IS NULL OR ptp_day = DATE '1970-01-01' THEN 'NA'
        WHEN ptp_day > DATE '2025-02-05' THEN 'Future PTP'
        WHEN ptp_day = DATE '2025-02-05' THEN 'Today’s PTP'
        ELSE 'Broken PTP' END AS ptp_type
FROM loan_accounts LEFT JOIN ($latest_contact) ON application_id = application_no
