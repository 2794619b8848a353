SELECT application_no, zone_name, cluster_name, officer_emp_id, opening_pos,
    if(officer_emp_id IS NULL, 'no_officer', 'officer_not_on_roster') AS reason
FROM ($open_field_accounts)
WHERE NOT EXISTS (SELECT 1 FROM staff_roster WHERE employee_id = officer_emp_id)
