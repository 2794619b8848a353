SELECT zone_name, cluster_name, count(*) AS accounts,
    count(*) FILTER (ptp_type = 'Future PTP') AS future_ptp,
    count(*) FILTER (ptp_type = 'Today’s PTP') AS today_ptp,
    count(*) FILTER (ptp_type = 'Broken PTP') AS broken_ptp,
    count(*) FILTER (ptp_type = 'NA') AS no_ptp,
    coalesce(sum(opening_pos) FILTER (ptp_type = 'Broken PTP' AND isfinite(opening_pos)), 0) AS broken_principal,
    avg(DATE '2025-02-05' - ptp_date) FILTER (ptp_type = 'Broken PTP') AS mean_days_broken
FROM ($open_field_accounts)
GROUP BY zone_name, cluster_name
