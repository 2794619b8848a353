SELECT application_id, call_intensity, visit_intensity, dialer_contact, dialer_intensity,
    contact_id AS last_contact_id, contact_day AS last_contact_day
FROM ($contact_counts) JOIN ($latest_contact) USING (application_id)
