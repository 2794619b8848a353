SELECT risk_segment_1, risk_segment_2, opening_bucket, count(*) AS accounts,
    sum(COLUMNS('^(call|visit|total)_coverage'))::BIGINT,
    avg(total_intensity) AS mean_intensity,
    coalesce(sum(opening_pos) FILTER (isfinite(opening_pos)), 0) AS principal,
    coalesce(sum(opening_pos) FILTER (isfinite(opening_pos) AND total_intensity = 0), 0) AS uncovered_principal
FROM ($open_field_accounts)
GROUP BY risk_segment_1, risk_segment_2, opening_bucket
