SELECT coalesce(COLUMNS(*)::VARCHAR, '-') FROM (
    SELECT * REPLACE (replace(replace(opening_pos::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity') AS opening_pos)
    FROM ($account_table)
)
