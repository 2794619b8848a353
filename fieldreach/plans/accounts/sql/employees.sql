SELECT * FROM staff_roster
WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY row_no) = 1
