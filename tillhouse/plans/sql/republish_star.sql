-- Both stars are built whole, one for each value of `is_after`, and their rows compared as text.
WITH stages AS (
    SELECT unnest([false, true]) AS is_after, greatest(
        (SELECT max(delivered_on) FROM till_feed), (SELECT max(delivered_on) FROM loyalty_feed)
    ) AS newest
), sales AS (
    SELECT *
    FROM sound_till_rows
    JOIN stages ON is_after OR delivered_on < newest
    QUALIFY version = min(version) OVER (PARTITION BY is_after, tx_id)
), known AS (
    SELECT *
    FROM customer_candidates
    JOIN stages ON is_after OR delivered_on IS NULL OR delivered_on < newest
    WHERE customer_type <> 'inferred'
    QUALIFY precedence = min(precedence) OVER (PARTITION BY is_after, customer_id)
), contents (table_name, is_after, content, revenue) AS (
    SELECT 'dim_customer', is_after, json_array(customer_id, full_name, tier, updated_at), NULL
    FROM known
    UNION
    SELECT 'dim_customer', is_after, json_array(customer_id, min(sale_timestamp)), NULL
    FROM sales ANTI JOIN known USING (is_after, customer_id)
    GROUP BY is_after, customer_id
    UNION
    SELECT 'dim_date', is_after, json_array(unnest(days)), NULL
    FROM (
        SELECT is_after, generate_series(min(date_day), max(date_day), INTERVAL 1 DAY) AS days
        FROM sales
        GROUP BY ALL
    )
    UNION
    SELECT 'dim_item', is_after, json_array(item_code), NULL FROM ensure_default_member, stages
    UNION
    SELECT 'dim_store', is_after, json_array(store_id, city, region), NULL FROM sales
    UNION
    SELECT 'fct_order_items', is_after, json_merge_patch(to_json(l), '{"version": 0}'), line_revenue
    FROM version_lines AS l JOIN sales USING (tx_id, version)
    UNION
    SELECT 'fct_orders', is_after, json_merge_patch(to_json(o), '{"version": 0}'), order_revenue
    FROM version_orders AS o JOIN sales USING (tx_id, version)
), compared AS (
    SELECT table_name, content, revenue, bool_or(NOT is_after) AS was, bool_or(is_after) AS stays
    FROM contents
    GROUP BY ALL
)
SELECT table_name, table_name || '.parquet' AS export_path,
    count(*) FILTER (was) AS rows_before, count(*) FILTER (stays) AS rows_after,
    count(*) FILTER (NOT was) AS rows_added, count(*) FILTER (NOT stays) AS rows_removed,
    if(table_name LIKE 'fct%', coalesce(sum(revenue) FILTER (was), 0), NULL)::DECIMAL(18, 2)
        AS revenue_before,
    if(table_name LIKE 'fct%', coalesce(sum(revenue) FILTER (stays), 0), NULL)::DECIMAL(18, 2)
        AS revenue_after
FROM unnest(
    ['dim_customer', 'dim_date', 'dim_item', 'dim_store', 'fct_order_items', 'fct_orders']
) AS names (table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
