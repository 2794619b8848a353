WITH counts AS (
    SELECT application_no,
        count(*) FILTER (feedback_type = 'Call') AS calls,
        count(*) FILTER (feedback_type = 'Visit') AS visits
    FROM loan_accounts LEFT JOIN contact_log ON application_id = application_no
    GROUP BY application_no
)
SELECT application_no,
    (calls > 0)::INTEGER AS call_coverage,
    (visits > 0)::INTEGER AS visit_coverage,
    (calls + visits > 0)::INTEGER AS total_coverage,
    calls AS call_intensity, visits AS visit_intensity, calls + visits AS total_intensity
FROM counts
