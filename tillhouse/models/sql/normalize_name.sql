SELECT raw_name AS raw_value, count(*) AS occurrences, full_name
FROM loyalty_rows
GROUP BY ALL
