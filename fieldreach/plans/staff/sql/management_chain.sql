WITH RECURSIVE staff AS ($employees),
walks AS (
    SELECT employee_id, employee_id AS superior_id, reports_to_id AS next_id, [employee_id] AS met FROM staff
    UNION ALL
    SELECT walks.employee_id, staff.employee_id, staff.reports_to_id, list_append(met, staff.employee_id)
    FROM walks JOIN staff ON staff.employee_id = next_id
    WHERE NOT list_contains(met, next_id)
)
SELECT employee_id, superior_id, (len(met) - 1)::INTEGER AS distance,
    first_value(
        CASE WHEN next_id IS NULL THEN 'top' WHEN list_contains(met, next_id) THEN 'cycle' ELSE 'missing_manager' END
    ) OVER (PARTITION BY employee_id ORDER BY len(met) DESC) AS chain_end
FROM walks
