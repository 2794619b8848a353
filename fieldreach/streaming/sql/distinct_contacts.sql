SELECT DISTINCT contact_id, application_id, contact_day, contact_ts, feedback_type, disposition, ptp_day,
    agent_emp_id, make_timestamp(epoch_us(received_at)) AS received_at
FROM ($timed_contacts)
