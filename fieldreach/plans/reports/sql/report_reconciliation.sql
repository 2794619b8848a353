WITH reports(report) AS (
    VALUES ('report_zone'), ('report_bucket_zone'), ('report_zone_bucket'), ('report_state_bucket'),
        ('report_officer'), ('report_manager')
), marked AS (
    SELECT report, application_no, opening_pos,
        CASE report
            WHEN 'report_zone' THEN zone_name IS NOT NULL
            WHEN 'report_state_bucket' THEN state_name IS NOT NULL AND opening_bucket IS NOT NULL
            WHEN 'report_officer' THEN officer_name IS NOT NULL
            WHEN 'report_manager' THEN manager_name IS NOT NULL AND officer_name IS NOT NULL
            ELSE zone_name IS NOT NULL AND opening_bucket IS NOT NULL
        END AS listed
    FROM reports LEFT JOIN ($open_field_accounts) ON true
)
SELECT report, count(application_no) AS open_accounts,
    count(application_no) FILTER (listed) AS listed_accounts,
    count(application_no) FILTER (NOT listed) AS unlisted_accounts,
    coalesce(sum(opening_pos) FILTER (NOT listed AND isfinite(opening_pos)), 0) AS unlisted_principal
FROM marked
GROUP BY report
