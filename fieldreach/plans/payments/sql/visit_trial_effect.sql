WITH accepted AS (SELECT * FROM ($load_payments) WHERE outcome = 'accepted'),
participants AS (
    SELECT *, EXISTS (
        FROM accepted WHERE accepted.application_no = draw.application_no AND paid_on - assigned_on BETWEEN 1 AND 14
    ) AS paid
    FROM (FROM visit_trial QUALIFY row_no = min(row_no) OVER (PARTITION BY application_no)) AS draw
    WHERE application_no IS NOT NULL AND arm IN ('Visit', 'Control') AND assigned_on IS NOT NULL
),
counted AS (
    SELECT CASE grouping(dpd_bucket, bounce_status, category)
            WHEN 3 THEN 'dpd_bucket' WHEN 5 THEN 'bounce_status' WHEN 6 THEN 'category' ELSE 'all' END AS trait,
        coalesce(dpd_bucket::VARCHAR, bounce_status, category) AS trait_value,
        count(*) FILTER (arm = 'Visit') AS visit_accounts,
        count(*) FILTER (arm = 'Visit' AND paid) AS visit_paid,
        count(visited_on) FILTER (arm = 'Visit') AS visit_visited,
        count(*) FILTER (arm = 'Control') AS control_accounts,
        count(*) FILTER (arm = 'Control' AND paid) AS control_paid,
        count(visited_on) FILTER (arm = 'Control') AS control_visited
    FROM participants
    GROUP BY GROUPING SETS ((dpd_bucket), (bounce_status), (category), ())
)
SELECT * EXCLUDE (p, q), p - q AS effect,
    sqrt(p * (1 - p) / visit_accounts + q * (1 - q) / control_accounts) AS std_error
FROM (
    SELECT *, visit_paid / nullif(visit_accounts, 0) AS p, control_paid / nullif(control_accounts, 0) AS q FROM counted
)
