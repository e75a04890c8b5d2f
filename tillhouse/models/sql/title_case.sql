SELECT raw_city AS raw_value, count(*) AS occurrences, city
FROM till_rows
GROUP BY ALL
