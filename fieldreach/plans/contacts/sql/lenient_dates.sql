SELECT contact_id, contact_day, contact_second, contact_ts, ptp_day FROM ($timed_contacts)
