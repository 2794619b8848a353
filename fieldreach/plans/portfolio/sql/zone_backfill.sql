WITH account_dates AS (
    SELECT application_no, zone_name,
        unnest(generate_series(DATE '2025-01-07', DATE '2025-02-05', INTERVAL 1 DAY))::DATE AS report_date
    FROM ($open_field_accounts)
    WHERE zone_name IS NOT NULL
)
SELECT report_date, zone_name, count(DISTINCT application_no) AS accounts,
    count(*) FILTER (feedback_type = 'Call' AND contact_day = report_date - 1) AS total_ftd_calls,
    count(*) FILTER (feedback_type = 'Visit' AND contact_day = report_date - 1) AS ftd_visits,
    count(DISTINCT application_id) FILTER (feedback_type = 'Call') AS call_coverage,
    count(DISTINCT application_id) FILTER (feedback_type = 'Visit') AS visit_coverage,
    count(DISTINCT application_id) FILTER (feedback_type IN ('Call', 'Visit')) AS total_coverage
FROM account_dates
LEFT JOIN ($timed_contacts) ON application_id = application_no AND contact_day < report_date
GROUP BY report_date, zone_name
