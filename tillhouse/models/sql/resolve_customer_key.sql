SELECT raw_contact AS raw_value, count(*) AS occurrences, customer_id
FROM till_rows
GROUP BY ALL
