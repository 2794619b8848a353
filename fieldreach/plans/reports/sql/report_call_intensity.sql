WITH reported AS (
    SELECT *, call_coverage AS major, zone_name AS minor FROM ($open_field_accounts)
    WHERE call_intensity IN (0, 1)
)
SELECT row_number() OVER (ORDER BY kind = 2, major, kind, minor) AS line_no,
    major_label AS called, minor_label AS zone_name, accounts,
    call_coverage, visit_coverage, total_coverage, call_intensity, visit_intensity, total_intensity,
    round_even(call_coverage_pct * 10, 0) / 10 AS call_coverage_pct,
    round_even(visit_coverage_pct * 10, 0) / 10 AS visit_coverage_pct,
    round_even(total_coverage_pct * 10, 0) / 10 AS total_coverage_pct
FROM ($coverage_lines)
