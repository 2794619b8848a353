SELECT opening_bucket,
    CASE call_intensity WHEN 0 THEN '0' WHEN 1 THEN '1' ELSE '2+' END AS call_band,
    CASE visit_intensity WHEN 0 THEN '0' WHEN 1 THEN '1' ELSE '2+' END AS visit_band,
    count(*) AS accounts,
    count(*) FILTER (status = 'Paid') AS paid_accounts,
    paid_accounts / accounts AS resolution_rate,
    coalesce(sum(opening_pos) FILTER (isfinite(opening_pos)), 0) AS principal,
    coalesce(sum(opening_pos) FILTER (isfinite(opening_pos) AND status = 'Paid'), 0) AS paid_principal
FROM ($account_table)
WHERE field_allocation = 'Yes'
GROUP BY opening_bucket, call_band, visit_band
