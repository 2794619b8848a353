WITH sums AS (
    SELECT application_no, sum(amount) AS paid, sum(amount) FILTER (paid_on = DATE '2025-02-04') AS paid_yesterday
    FROM ($cycle_payments)
    GROUP BY application_no
)
SELECT zone_name, opening_bucket, count(*) AS accounts, count(paid) AS paying_accounts,
    coalesce(sum(opening_pos) FILTER (isfinite(opening_pos)), 0) AS principal,
    coalesce(sum(paid), 0) AS collected,
    coalesce(sum(paid_yesterday), 0) AS ftd_collected,
    coalesce(sum(paid) FILTER (total_coverage = 0), 0) AS uncovered_collected,
    count(*) FILTER (status = 'Unpaid' AND paid IS NOT NULL) AS unpaid_with_payment,
    count(*) FILTER (status = 'Paid' AND paid IS NULL) AS paid_without_payment
FROM ($account_table) LEFT JOIN sums USING (application_no)
GROUP BY zone_name, opening_bucket
