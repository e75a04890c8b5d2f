SELECT month_start,
    CASE grouping(region, city, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'city'
        WHEN 3 THEN 'region' ELSE 'chain' END AS geo_level,
    region, city, store_id,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue,
    count(*) FILTER (is_purchase) AS orders,
    (
        (10 * sum(purchase_cents) // nullif(count(*) FILTER (is_purchase), 0))::BIGINT * 0.001
    )::DECIMAL(18, 2) AS average_order_value
FROM order_figures
GROUP BY month_start, ROLLUP (region, city, store_id)
