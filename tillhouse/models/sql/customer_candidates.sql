-- Every row that could describe a customer. Sorting by `precedence` puts the right one first.
SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_type = 'inferred',
        if(customer_type = 'member', updated_at, NULL) DESC NULLS LAST,
        updated_at NULLS LAST, full_name NULLS LAST, tier
) AS precedence
FROM (
    SELECT cust_email AS customer_id, cust_email, full_name, tier, updated_at,
        'member' AS customer_type, delivered_on
    FROM loyalty_rows
    WHERE cust_email NOT IN ('__guest__', '__unknown__')
    UNION ALL
    SELECT customer_id, customer_id, 'Unknown', 'None', sale_timestamp, 'inferred', delivered_on
    FROM till_rows
    WHERE contact_type = 'email'
    UNION ALL
    SELECT '__guest__', NULL, 'Guest', 'None', NULL, 'guest', NULL
    UNION ALL
    SELECT '__unknown__', NULL, 'Unknown', 'None', NULL, 'unknown', NULL
)
