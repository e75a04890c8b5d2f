SELECT raw_code AS raw_value, count(*) AS occurrences, item_code
FROM listed_lines
GROUP BY ALL
