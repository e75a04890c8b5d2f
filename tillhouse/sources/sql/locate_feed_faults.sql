WITH numbered AS (
    SELECT feed, file_name, line_no,
        count(nullif(text, '')) OVER so_far AS line_number, count(*) OVER so_far AS physical_line
    FROM archived_lines
    WINDOW so_far AS (PARTITION BY feed, file_name ORDER BY line_no)
), judged AS (
    SELECT feed, file_name, line_number, physical_line,
        CASE
            WHEN is_header THEN if(fields = header, NULL, 'bad_header')
            WHEN is_bad THEN 'bad_width'
            WHEN is_repaired THEN 'repaired'
        END AS fault,
        width AS expected_fields, len(fields)::INTEGER AS actual_fields
    FROM vendor_lines
    JOIN numbered USING (feed, file_name, line_no)
)
SELECT *, line_number IS NOT DISTINCT FROM
    min(line_number) FILTER (fault <> 'repaired') OVER (PARTITION BY feed, file_name) AS stops_load
FROM judged
WHERE fault IS NOT NULL
UNION ALL
SELECT feed, file_name, 0, 0, 'no_header', width, 0, true
FROM archived_lines
GROUP BY feed, file_name, width
HAVING max(text) = ''
