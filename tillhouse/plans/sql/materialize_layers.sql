SELECT 'brz_catalog' AS table_name, 'bronze' AS layer, 'view' AS kind, count(*) AS row_count
FROM catalog_feed
UNION ALL SELECT 'brz_customers', 'bronze', 'view', count(*) FROM loyalty_feed
UNION ALL SELECT 'brz_pos_system', 'bronze', 'view', count(*) FROM till_feed
UNION ALL SELECT 'stg_catalog', 'silver', 'view', count(*) FROM stg_catalog
UNION ALL SELECT 'stg_customers', 'silver', 'view', count(*) FROM stg_customers
UNION ALL SELECT 'stg_pos_orders', 'silver', 'view', count(*) FROM stg_pos_orders
UNION ALL SELECT 'stg_pos_order_items', 'silver', 'view', count(*) FROM stg_pos_order_items
UNION ALL SELECT 'dim_item', 'gold', 'table', count(*) FROM dim_item
UNION ALL SELECT 'dim_customer', 'gold', 'table', count(*) FROM dim_customer
UNION ALL SELECT 'dim_store', 'gold', 'table', count(*) FROM dim_store
UNION ALL SELECT 'dim_date', 'gold', 'table', count(*) FROM dim_date
UNION ALL SELECT 'fct_order_items', 'gold', 'table', count(*) FROM fct_order_items
UNION ALL SELECT 'fct_orders', 'gold', 'table', count(*) FROM fct_orders
