-- Every non-empty line of every vendor file, with its fields before and after repair.
-- Fields are taken off the front of the line one at a time.
WITH RECURSIVE peeled AS (
    SELECT feed, width, header, file_name, line_no, text, text || ',' AS rest,
        []::VARCHAR[] AS fields
    FROM archived_lines
    WHERE text <> ''
    UNION ALL
    SELECT feed, width, header, file_name, line_no, text,
        rest[if(quoted = '', strpos(rest, ','), length(quoted)) + 1:],
        list_append(
            fields, if(quoted = '', split_part(rest, ',', 1), replace(quoted[2:-3], '""', '"'))
        )
    FROM (SELECT *, regexp_extract(rest, '^"([^"]|"")*",') AS quoted FROM peeled WHERE rest <> '')
)
SELECT * EXCLUDE (rest),
    line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_header,
    feed = 'loyalty' AND len(fields) > width AS is_repaired,
    len(fields) <> width AND NOT is_repaired AS is_bad,
    [
        nullif(f, '')
            FOR f IN if(
                is_repaired,
                [fields[1], array_to_string(fields[2:-3], ','), fields[-2], fields[-1]], fields
            )
    ] AS cells
FROM peeled
WHERE rest = ''
