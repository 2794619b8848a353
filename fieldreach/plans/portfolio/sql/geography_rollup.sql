SELECT CASE grouping(zone_name, state_name, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'zone'
        ELSE 'all' END AS rollup_level,
    zone_name, state_name, city, count(*) AS accounts,
    count(*) FILTER (total_coverage = 1) AS covered,
    count(DISTINCT officer_emp_id) AS officers,
    avg(total_intensity) AS mean_intensity,
    coalesce(sum(opening_pos) FILTER (isfinite(opening_pos)), 0) AS principal
FROM ($open_field_accounts)
GROUP BY ROLLUP (zone_name, state_name, city)
