SELECT raw_time AS raw_value, count(*) AS occurrences, updated_at
FROM loyalty_rows
GROUP BY ALL
