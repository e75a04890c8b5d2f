SELECT store_id,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue,
    count(*) FILTER (is_purchase) AS orders,
    (
        (10 * sum(purchase_cents) // nullif(count(*) FILTER (is_purchase), 0))::BIGINT * 0.001
    )::DECIMAL(18, 2) AS average_order_value
FROM order_figures
GROUP BY ALL
