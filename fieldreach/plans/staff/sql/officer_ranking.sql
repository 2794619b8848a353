WITH officers AS (
    SELECT zone_name, officer_emp_id, count(*) AS accounts, count(*) FILTER (visit_coverage = 1) AS visited
    FROM ($open_field_accounts)
    WHERE zone_name IS NOT NULL AND officer_emp_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, visited / accounts AS visit_rate,
    sum(visited) OVER (PARTITION BY zone_name) / sum(accounts) OVER (PARTITION BY zone_name) AS zone_visit_rate,
    rank() OVER (PARTITION BY zone_name ORDER BY visited / accounts DESC, accounts DESC) AS zone_rank
FROM officers
