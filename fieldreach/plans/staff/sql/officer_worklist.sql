SELECT officer_emp_id,
    row_number() OVER (
        PARTITION BY officer_emp_id
        ORDER BY if(isnan(opening_pos), NULL, opening_pos) DESC NULLS LAST, application_no
    )::INTEGER AS priority_no,
    application_no, customer_name, opening_pos,
    CASE WHEN ptp_type = 'Broken PTP' THEN 'broken_promise'
        WHEN total_intensity = 0 THEN 'no_contact'
        ELSE 'one_contact' END AS reason
FROM ($open_field_accounts)
WHERE officer_emp_id IS NOT NULL AND (ptp_type = 'Broken PTP' OR total_intensity IN (0, 1))
QUALIFY priority_no <= 5
