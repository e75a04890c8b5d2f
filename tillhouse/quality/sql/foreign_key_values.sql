-- Every non-null value of every foreign key, as text, with the number of rows that hold it.
SELECT table_name, column_name, value, count(*) AS holders
FROM (
    SELECT 'stg_pos_order_items' AS table_name, tx_id FROM stg_pos_order_items
    UNION ALL BY NAME
    SELECT 'fct_order_items' AS table_name, tx_id, item_code, date_day::VARCHAR AS date_day,
        customer_id, store_id
    FROM fct_order_items
    UNION ALL BY NAME
    SELECT 'fct_orders' AS table_name, date_day::VARCHAR AS date_day, customer_id, store_id
    FROM fct_orders
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
GROUP BY ALL
