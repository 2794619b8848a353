SELECT winner.application_no, winner.row_no, winner.officer_name, winner.officer_mobile, winner.officer_emp_id,
    winner.cluster_name, winner.allocation_logic, winner.allocation_status,
    count(*) - 1 AS rows_dropped,
    bool_or(
        entry.officer_emp_id IS DISTINCT FROM winner.officer_emp_id
        OR entry.allocation_logic IS DISTINCT FROM winner.allocation_logic
        OR entry.allocation_status IS DISTINCT FROM winner.allocation_status
    ) AS conflicting
FROM ($first_allocations) AS winner JOIN allocations AS entry USING (application_no)
GROUP BY ALL
