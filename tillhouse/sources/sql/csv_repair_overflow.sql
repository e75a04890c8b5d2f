SELECT file_name, cells[1] AS cust_email, cells[2] AS full_name, cells[3] AS tier,
    cells[4] AS updated_at,
    (len(fields) - width)::INTEGER AS surplus_fields
FROM loaded_lines
WHERE feed = 'loyalty' AND NOT is_header
