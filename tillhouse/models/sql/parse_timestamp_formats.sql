SELECT raw_time AS raw_value, count(*) AS occurrences, sale_timestamp
FROM till_rows
GROUP BY ALL
