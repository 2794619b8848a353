SELECT application_no, coalesce(disposition, 'No Feedback') AS disposition, contact_id
FROM loan_accounts LEFT JOIN ($latest_feedback) ON application_id = application_no
