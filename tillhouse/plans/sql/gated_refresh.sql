-- A table is skipped if a table above it fails. The only checks that can lack a table are the
-- facts' links to a skipped dimension, and those pass on any full build.
WITH assessed AS (
    SELECT table_name, above, row_count,
        count(*) FILTER (status = 'error')::INTEGER AS failed_checks,
        count(*) FILTER (status = 'warn')::INTEGER AS warnings
    FROM (VALUES
        ('stg_catalog', []), ('stg_customers', []), ('stg_pos_orders', []),
        ('stg_pos_order_items', []),
        ('dim_item', ['stg_catalog']),
        ('dim_customer', ['stg_customers', 'stg_pos_orders']),
        ('dim_store', ['stg_pos_orders']),
        ('dim_date', ['stg_pos_orders']),
        ('fct_order_items', ['stg_catalog', 'dim_item', 'stg_pos_orders', 'stg_pos_order_items']),
        (
            'fct_orders',
            ['stg_catalog', 'dim_item', 'stg_pos_orders', 'stg_pos_order_items', 'fct_order_items']
        )
    ) AS lineage (table_name, above)
    JOIN materialize_layers USING (table_name)
    JOIN quality_report USING (table_name)
    GROUP BY ALL
)
SELECT table_name, if(is_skipped, 'skipped', if(failed_checks > 0, 'failed', 'passed')) AS status,
    if(is_skipped, NULL, row_count) AS row_count,
    if(is_skipped, NULL, failed_checks) AS failed_checks,
    if(is_skipped, NULL, warnings) AS warnings
FROM (
    SELECT *,
        EXISTS (
            SELECT 1
            FROM assessed AS other
            WHERE other.failed_checks > 0 AND list_contains(assessed.above, other.table_name)
        ) AS is_skipped
    FROM assessed
)
