-- One row per cell of `lines`: a title, a line_no and the line as JSON, supplied by the including statement.
SELECT title, line_no, header,
    if(json_type(line, column_name) = 'VARCHAR', line ->> column_name, NULL) AS text_value,
    if(json_type(line, column_name) = 'VARCHAR', NULL, line ->> column_name)::DOUBLE AS number_value
FROM (SELECT *, unnest(json_keys(line)) AS column_name FROM lines)
JOIN ($business_headers) USING (column_name)
