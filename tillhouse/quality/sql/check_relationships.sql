WITH newest AS (
    SELECT max(delivered_on) AS day FROM till_feed
), earlier AS (
    SELECT * FROM till_rows WHERE delivered_on < (SELECT day FROM newest)
), parents AS (
    SELECT 'stg_pos_order_items' AS only_for, 'tx_id' AS column_name, tx_id AS value FROM earlier
    UNION SELECT 'fct_order_items', 'tx_id', tx_id FROM earlier WHERE items_sold IS NOT NULL
    UNION SELECT NULL, 'item_code', item_code FROM dim_item
    UNION SELECT NULL, 'store_id', store_id FROM earlier
    UNION SELECT NULL, 'customer_id', customer_id FROM customer_candidates
        WHERE delivered_on IS NULL OR delivered_on < (SELECT day FROM newest)
    UNION SELECT NULL, 'date_day', date_day::VARCHAR FROM date_spine
        WHERE date_day BETWEEN (SELECT min(sale_timestamp)::DATE FROM earlier)
            AND (SELECT max(sale_timestamp)::DATE FROM earlier)
)
SELECT table_name, column_name, value AS missing_value, holders AS orphan_rows
FROM foreign_key_values AS child
ANTI JOIN parents
    ON parents.column_name = child.column_name AND parents.value = child.value
        AND coalesce(only_for, table_name) = table_name
