WITH parents AS (
    SELECT 'stg_pos_order_items' AS only_for, 'tx_id' AS column_name, tx_id AS value
    FROM stg_pos_orders
    UNION SELECT 'fct_order_items', 'tx_id', tx_id FROM fct_orders
    UNION SELECT NULL, 'item_code', item_code FROM dim_item
    UNION SELECT NULL, 'store_id', store_id FROM dim_store
    UNION SELECT NULL, 'customer_id', customer_id FROM dim_customer
    UNION SELECT NULL, 'date_day', date_day::VARCHAR FROM dim_date
), newest_records AS (
    SELECT cust_email, max(updated_at) FROM loyalty_rows WHERE cust_email IS NOT NULL GROUP BY ALL
), members AS (
    SELECT customer_id, updated_at FROM dim_customer WHERE customer_type = 'member'
), findings (table_name, check_name, column_name, failures) AS (
    SELECT table_name, 'not_null', column_name, null_rows FROM check_not_null
    UNION ALL SELECT table_name, 'unique', column_name, 1 FROM check_unique
    UNION ALL SELECT table_name, 'accepted_values', column_name, 1 FROM check_accepted_values
    UNION ALL SELECT table_name, 'relationships', column_name, holders
        FROM foreign_key_values AS child
        ANTI JOIN parents
            ON parents.column_name = child.column_name AND parents.value = child.value
                AND coalesce(only_for, table_name) = table_name
    UNION ALL SELECT 'stg_catalog', 'warn_unsplit_descriptions', '', count(*)
        FROM warn_unsplit_descriptions
    UNION ALL SELECT 'stg_pos_order_items', 'warn_unknown_items', '', count(*)
        FROM warn_unknown_items
    UNION ALL SELECT 'stg_pos_order_items', 'warn_sale_and_return', '', count(*)
        FROM warn_sale_and_return
    UNION ALL SELECT 'dim_customer', 'check_members_latest', '', count(DISTINCT cust_email)
        FROM (
            (FROM newest_records EXCEPT FROM members)
                UNION (FROM members EXCEPT FROM newest_records)
        )
    UNION ALL SELECT 'fct_order_items', 'reconcile_quantity', '', count(*) FROM reconcile_quantity
    UNION ALL SELECT 'fct_order_items', 'check_fraction_sums', '', count(*) FROM check_fraction_sums
    UNION ALL SELECT 'fct_orders', 'reconcile_order_count', '', count(*) FROM reconcile_order_count
    UNION ALL SELECT 'fct_orders', 'reconcile_revenue', '', count(*) FROM reconcile_revenue
    -- The checks above that list only their failures, so that they appear when they pass.
    UNION ALL SELECT unnest(tables), check_name, column_name, 0 FROM (VALUES
        ('unique', 'item_code', ['stg_catalog', 'dim_item']),
        ('unique', 'tx_id', ['stg_pos_orders', 'fct_orders']),
        ('unique', 'tx_id|item_code', ['stg_pos_order_items', 'fct_order_items']),
        ('unique', 'customer_id', ['dim_customer']),
        ('unique', 'store_id', ['dim_store']),
        ('unique', 'date_day', ['dim_date']),
        ('accepted_values', 'tier', ['stg_customers', 'dim_customer']),
        ('accepted_values', 'contact_type', ['stg_pos_orders']),
        ('accepted_values', 'customer_type', ['dim_customer']),
        ('relationships', 'tx_id', ['stg_pos_order_items', 'fct_order_items']),
        ('relationships', 'item_code', ['fct_order_items']),
        ('relationships', 'date_day', ['fct_order_items', 'fct_orders']),
        ('relationships', 'customer_id', ['fct_order_items', 'fct_orders']),
        ('relationships', 'store_id', ['fct_order_items', 'fct_orders'])
    ) AS declared (check_name, column_name, tables)
)
SELECT table_name, check_name, column_name,
    if(starts_with(check_name, 'warn_'), 'warn', 'error') AS severity,
    sum(failures)::BIGINT AS failures,
    if(sum(findings.failures) = 0, 'pass', severity) AS status
FROM findings
GROUP BY table_name, check_name, column_name
