WITH reported AS (
    SELECT *, officer_name AS major, '' AS minor FROM ($open_field_accounts)
)
SELECT row_number() OVER (ORDER BY kind, major) AS line_no,
    major_label AS officer_name, accounts,
    click_to_ftd_calls, total_ftd_calls,
    round_even(click_to_ftd_calls_pct, 0) AS click_to_ftd_calls_pct,
    ftd_visits, round_even(ftd_visits_pct, 0) AS ftd_visits_pct,
    call_coverage, visit_coverage, total_coverage, call_intensity, visit_intensity, total_intensity,
    round_even(call_coverage_pct, 0) AS call_coverage_pct,
    round_even(visit_coverage_pct, 0) AS visit_coverage_pct,
    round_even(total_coverage_pct, 0) AS total_coverage_pct
FROM ($coverage_lines)
WHERE kind <> 1
