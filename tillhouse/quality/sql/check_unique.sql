SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_catalog' AS table_name, 'item_code' AS column_name, item_code AS key_value
    FROM stg_catalog
    UNION ALL SELECT 'stg_pos_orders', 'tx_id', tx_id FROM stg_pos_orders
    UNION ALL SELECT 'stg_pos_order_items', 'tx_id|item_code', tx_id || '|' || item_code
        FROM stg_pos_order_items
    UNION ALL SELECT 'dim_item', 'item_code', item_code FROM dim_item
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id FROM dim_customer
    UNION ALL SELECT 'dim_store', 'store_id', store_id FROM dim_store
    UNION ALL SELECT 'dim_date', 'date_day', date_day::VARCHAR FROM dim_date
    UNION ALL SELECT 'fct_order_items', 'tx_id|item_code', tx_id || '|' || item_code
        FROM fct_order_items
    UNION ALL SELECT 'fct_orders', 'tx_id', tx_id FROM fct_orders
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
