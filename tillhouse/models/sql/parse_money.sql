SELECT raw_price AS raw_value, count(*) AS occurrences, unit_price
FROM listed_lines
GROUP BY ALL
