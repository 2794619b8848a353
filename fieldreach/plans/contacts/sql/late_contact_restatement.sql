SELECT contact_day, feedback_type, count(*) AS final_count,
    count(*) FILTER (delay <= 0) AS on_time_count,
    count(*) FILTER (delay > 0) AS late_count,
    count(DISTINCT application_id) - count(DISTINCT application_id) FILTER (delay <= 0) AS accounts_missed,
    coalesce(max(delay) FILTER (delay > 0), 0)::INTEGER AS max_days_late
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - contact_day AS delay FROM ($timed_contacts))
WHERE feedback_type IN ('Call', 'Visit') AND application_id IS NOT NULL AND contact_day IS NOT NULL
GROUP BY contact_day, feedback_type
