SELECT * FROM ($open_field_accounts) WHERE visit_intensity IN (0, 1)
