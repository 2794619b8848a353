WITH reported AS (
    SELECT *, opening_bucket AS major, zone_name AS minor, true AS in_subtotal FROM ($open_field_accounts)
)
SELECT row_number() OVER (ORDER BY kind = 2, major, kind, minor) AS line_no,
    major_label AS opening_bucket, minor_label AS zone_name, accounts,
    call_coverage, visit_coverage, total_coverage, call_intensity, visit_intensity, total_intensity,
    if(kind = 2, trunc(call_coverage_pct), ceil(call_coverage_pct))::BIGINT AS call_coverage_pct,
    if(kind = 2, trunc(visit_coverage_pct), ceil(visit_coverage_pct))::BIGINT AS visit_coverage_pct,
    if(kind = 2, trunc(total_coverage_pct), ceil(total_coverage_pct))::BIGINT AS total_coverage_pct
FROM ($coverage_lines)
