WITH newest AS (
    SELECT application_no, dpd_bucket AS current_bucket FROM ($load_account_updates)
    WHERE outcome = 'accepted' AND dpd_bucket IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_no ORDER BY export_day DESC, row_no DESC) = 1
)
SELECT dpd_bucket AS opening_bucket, current_bucket, count(*) AS accounts,
    coalesce(sum(opening_pos) FILTER (isfinite(opening_pos)), 0) AS principal,
    count(*) / sum(count(*)) OVER (PARTITION BY dpd_bucket) AS roll_rate,
    CASE sign(current_bucket - dpd_bucket) WHEN 1 THEN 'rolled_forward' WHEN 0 THEN 'stable' ELSE 'rolled_back' END
        AS movement
FROM loan_accounts JOIN newest USING (application_no)
WHERE dpd_bucket IS NOT NULL
GROUP BY dpd_bucket, current_bucket
