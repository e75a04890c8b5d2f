-- Each of the two batches that an address appears in flags one of its records.
SELECT cust_email, count(DISTINCT is_new) AS latest_records, count(*) AS records
FROM (SELECT cust_email, delivered_on = max(delivered_on) OVER () AS is_new FROM loyalty_rows)
WHERE cust_email IS NOT NULL
GROUP BY ALL
HAVING latest_records <> 1
