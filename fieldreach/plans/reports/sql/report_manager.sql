WITH reported AS (
    SELECT *, manager_name AS major, officer_name AS minor FROM ($open_field_accounts)
)
SELECT row_number() OVER (ORDER BY kind = 2, major, kind, minor) AS line_no,
    major_label AS manager_name, minor_label AS officer_name, accounts,
    click_to_ftd_calls, total_ftd_calls,
    round_even(total_ftd_calls_pct * 10, 0) / 10 AS total_ftd_calls_pct,
    ftd_visits, round_even(ftd_visits_pct * 10, 0) / 10 AS ftd_visits_pct,
    call_coverage, visit_coverage, total_coverage, call_intensity, visit_intensity, total_intensity,
    round_even(call_coverage_pct * 10, 0) / 10 AS call_coverage_pct,
    round_even(visit_coverage_pct * 10, 0) / 10 AS visit_coverage_pct,
    round_even(total_coverage_pct * 10, 0) / 10 AS total_coverage_pct
FROM ($coverage_lines)
