WITH held AS (
    SELECT application_no, officer_name, officer_mobile, officer_emp_id, cluster_name, reports_to,
        CASE WHEN allocation_logic IN ('Field ', 'Bucket Allocation') THEN 'Officer allocation'
            ELSE coalesce(allocation_logic, '-') END AS logic,
        if(logic = 'Officer allocation', logic, allocation_status) AS first_status,
        if(first_status = 'Officer allocation' AND job_role LIKE '%Manager%', 'Managers Allocation', first_status)
            AS final_status
    FROM loan_accounts
    LEFT JOIN ($first_allocations) USING (application_no)
    LEFT JOIN ($employees) ON employee_id = officer_emp_id
)
SELECT application_no, officer_name, officer_mobile, officer_emp_id, cluster_name, reports_to AS manager_name,
    logic AS allocation_logic, final_status AS allocation_status,
    if(final_status IN ('Officer allocation', 'Managers Allocation'), 'Yes', 'No') AS field_allocation
FROM held
