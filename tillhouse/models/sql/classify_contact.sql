SELECT raw_contact AS raw_value, count(*) AS occurrences, customer_contact, contact_type
FROM till_rows
GROUP BY ALL
