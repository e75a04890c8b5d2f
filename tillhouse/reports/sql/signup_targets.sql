SELECT *,
    row_number() OVER (
        PARTITION BY usual_store_id ORDER BY net_revenue DESC, customer_id
    )::INTEGER AS store_rank
FROM (
    SELECT customer_id,
        first(store_id ORDER BY store_orders DESC, store_id) AS usual_store_id,
        count(*) FILTER (is_purchase) AS orders,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue,
        max(sale_timestamp) FILTER (is_purchase) AS last_purchase_at
    FROM (
        SELECT *,
            count(*) FILTER (is_purchase) OVER (PARTITION BY customer_id, store_id) AS store_orders
        FROM order_figures
    )
    WHERE customer_type = 'inferred'
    GROUP BY ALL
)
WHERE orders > 0
