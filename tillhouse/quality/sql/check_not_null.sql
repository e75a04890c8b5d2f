SELECT table_name, column_name, null_rows
FROM (
    SELECT 'stg_catalog' AS table_name, count(*) - count(COLUMNS(*)) FROM stg_catalog
    UNION ALL BY NAME
    SELECT 'stg_customers' AS table_name, count(*) - count(COLUMNS(['updated_at']))
    FROM stg_customers
    UNION ALL BY NAME
    SELECT 'stg_pos_orders' AS table_name,
        count(*) - count(COLUMNS(['tx_id', 'sale_timestamp', 'store_id']))
    FROM stg_pos_orders
    UNION ALL BY NAME
    SELECT 'stg_pos_order_items' AS table_name, count(*) - count(COLUMNS(*))
    FROM stg_pos_order_items
    UNION ALL BY NAME
    SELECT 'dim_item' AS table_name, count(*) - count(COLUMNS(*)) FROM dim_item
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name,
        count(*) - count(COLUMNS(['customer_id', 'full_name', 'tier']))
    FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_store' AS table_name, count(*) - count(COLUMNS(*)) FROM dim_store
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, count(*) - count(COLUMNS(['date_day'])) FROM dim_date
    UNION ALL BY NAME
    SELECT 'fct_order_items' AS table_name,
        count(*) - count(COLUMNS(* EXCLUDE (sale_timestamp, is_return, order_fraction)))
    FROM fct_order_items
    UNION ALL BY NAME
    SELECT 'fct_orders' AS table_name,
        count(*) - count(COLUMNS(['tx_id', 'date_day', 'customer_id', 'store_id', 'order_revenue']))
    FROM fct_orders
) UNPIVOT (null_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
