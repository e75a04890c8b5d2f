SELECT raw_email AS raw_value, count(*) AS occurrences, cust_email
FROM loyalty_rows
GROUP BY ALL
