SELECT * FROM ($open_field_accounts) WHERE call_intensity IN (0, 1)
