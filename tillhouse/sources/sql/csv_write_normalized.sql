SELECT file_name, array_to_string(
    [
        if(regexp_matches(c, '[",\r\n]'), '"' || replace(c, '"', '""') || '"', coalesce(c, ''))
            FOR c IN cells
    ],
    ','
) AS line_text
FROM loaded_lines
