SELECT application_no, nbfc, customer_name, dpd_bucket AS opening_bucket, officer_name, officer_mobile,
    officer_emp_id, opening_pos, status, city, state_name, zone_name, cluster_name, risk_segment_1,
    risk_segment_2, allocation_logic, allocation_status, field_allocation, call_coverage, visit_coverage,
    total_coverage, disposition, call_intensity, visit_intensity, total_intensity, manager_name, ptp_date,
    ptp_type, dialer_coverage, dialer_contact, dialer_intensity, click_to_ftd_calls, total_ftd_calls,
    ftd_visits
FROM loan_accounts
JOIN ($payment_status_update) USING (application_no)
JOIN ($officer_allocation) USING (application_no)
JOIN ($risk_segments) USING (application_no)
JOIN ($contact_coverage) USING (application_no)
JOIN ($latest_disposition) USING (application_no)
JOIN ($ptp_classes) USING (application_no)
JOIN ($dialer_stats) USING (application_no)
JOIN ($ftd_counts) USING (application_no)
LEFT JOIN ($latest_contact) ON application_id = application_no
