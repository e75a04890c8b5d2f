SELECT table_name, column_name, value AS bad_value, count(*) AS occurrences
FROM (
    SELECT 'stg_customers' AS table_name, 'tier' AS column_name, tier AS value,
        ['Gold', 'Silver', 'None'] AS allowed
    FROM stg_customers
    UNION ALL SELECT 'dim_customer', 'tier', tier, ['Gold', 'Silver', 'None'] FROM dim_customer
    UNION ALL SELECT 'stg_pos_orders', 'contact_type', contact_type, ['email', 'invalid', 'guest']
        FROM stg_pos_orders
    UNION ALL SELECT 'dim_customer', 'customer_type', customer_type,
        ['member', 'inferred', 'guest', 'unknown']
        FROM dim_customer
)
WHERE NOT list_contains(allowed, value)
GROUP BY ALL
