SELECT superior_id AS employee_id, count(DISTINCT chain.employee_id) AS team_size,
    count(application_no) FILTER (distance = 0) AS own_accounts, count(application_no) AS accounts,
    coalesce(sum(COLUMNS('^(call|visit|total)_coverage')), 0)::BIGINT,
    avg(total_intensity) AS mean_intensity
FROM ($management_chain) AS chain LEFT JOIN ($open_field_accounts) ON officer_emp_id = chain.employee_id
GROUP BY superior_id
