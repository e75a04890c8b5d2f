SELECT * EXCLUDE (delivered_on, precedence)
FROM customer_candidates
WHERE precedence = 1
