WITH changes AS (
    SELECT application_no, max(export_day) AS last_export_day,
        any_value(
            COLUMNS('nbfc|dpd_bucket|opening_pos|paid_emi_count|city|state_name|zone_name')
            ORDER BY export_day DESC, row_no DESC
        )
    FROM ($load_account_updates)
    WHERE outcome = 'accepted'
    GROUP BY application_no
)
SELECT application_no,
    coalesce(changes.nbfc, base.nbfc) AS nbfc,
    coalesce(changes.dpd_bucket, base.dpd_bucket) AS dpd_bucket,
    coalesce(changes.opening_pos, base.opening_pos) AS opening_pos,
    coalesce(changes.paid_emi_count, base.paid_emi_count) AS paid_emi_count,
    coalesce(changes.city, base.city) AS city,
    coalesce(changes.state_name, base.state_name) AS state_name,
    coalesce(changes.zone_name, base.zone_name) AS zone_name,
    last_export_day,
    CASE WHEN base.application_no IS NULL THEN 'inserted'
        WHEN changes.application_no IS NULL THEN 'untouched'
        ELSE 'updated' END AS merge_action
FROM loan_accounts AS base FULL JOIN changes USING (application_no)
