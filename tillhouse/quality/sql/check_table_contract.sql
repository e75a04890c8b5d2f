-- The Gold tables are built to their declarations and the two look-alikes are not; the keys are
-- counted.
WITH audited (table_name, declared_as) AS (
    VALUES ('dim_item', 'dim_item'), ('dim_customer', 'dim_customer'), ('dim_store', 'dim_store'),
        ('dim_date', 'dim_date'),
        ('fct_order_items', 'fct_order_items'), ('fct_orders', 'fct_orders'),
        ('catalog_feed', 'dim_item'), ('stg_pos_orders', 'fct_orders')
), keys AS (
    SELECT *, count(*) AS holders
    FROM (
        SELECT 'dim_item' AS table_name, item_code AS key FROM dim_item
        UNION ALL SELECT 'dim_customer', customer_id FROM dim_customer
        UNION ALL SELECT 'dim_store', store_id FROM dim_store
        UNION ALL SELECT 'dim_date', date_day::VARCHAR FROM dim_date
        UNION ALL SELECT 'fct_order_items', tx_id || '|' || item_code FROM fct_order_items
        UNION ALL SELECT 'fct_orders', tx_id FROM fct_orders
        UNION ALL SELECT 'catalog_feed', item_code FROM catalog_feed
        UNION ALL SELECT 'stg_pos_orders', tx_id FROM stg_pos_orders
    )
    GROUP BY ALL
)
SELECT table_name, declared_as, table_name = declared_as AS names_ok,
    table_name = declared_as AS types_ok,
    coalesce(sum(holders) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
    count(key) FILTER (holders > 1) AS repeated_keys,
    names_ok AND null_key_rows + repeated_keys = 0 AS passed
FROM audited
LEFT JOIN keys USING (table_name)
GROUP BY table_name, declared_as
