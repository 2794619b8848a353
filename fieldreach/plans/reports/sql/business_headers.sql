SELECT * FROM (VALUES
    ('zone_name', 'Zone'), ('state_name', 'State'), ('opening_bucket', 'Opening Bucket'),
    ('called', 'Call Coverage'), ('visited', 'Visit Coverage'), ('officer_name', 'Officer Name'),
    ('disposition', 'Disposition'), ('accounts', 'Allocated Accounts'),
    ('click_to_ftd_calls', 'FTD Click to Call'), ('click_to_ftd_calls_pct', 'click_to_ftd_calls%'),
    ('total_ftd_calls', 'FTD Total Call'), ('total_ftd_calls_pct', 'FTD Total Calls%'),
    ('ftd_visits', 'FTD Visit'), ('ftd_visits_pct', 'FTD Visit%'),
    ('call_coverage', 'Unique Call Attempt'), ('call_coverage_pct', 'Call Coverage%'),
    ('visit_coverage', 'Unique Visit Attempt'), ('visit_coverage_pct', 'Visit Coverage %'),
    ('total_coverage', 'Unique Total Attempt'), ('total_coverage_pct', 'Total Coverage%'),
    ('call_intensity', 'Call Intensity'), ('visit_intensity', 'Visit Intensity'),
    ('total_intensity', 'Total Intensity'),
    ('east_pct', 'East %'), ('north_1_pct', 'North 1 %'), ('north_2_pct', 'North 2 %'),
    ('south_pct', 'South %'), ('west_1_pct', 'West 1 %'), ('west_2_pct', 'West 2 %'), ('total_pct', 'Total %')
) AS headers (column_name, header)
