SELECT date_day, store_id,
    coalesce(sum(order_revenue) FILTER (was_accepted), 0)::DECIMAL(18, 2) AS revenue_before,
    coalesce(sum(order_revenue) FILTER (version = 1), 0)::DECIMAL(18, 2) AS revenue_after,
    count(*) FILTER (was_accepted AND NOT is_return_order) AS orders_before,
    count(*) FILTER (version = 1 AND NOT is_return_order) AS orders_after,
    date_day + 7 < (SELECT max(delivered_on) FROM till_feed) AS is_restatement
FROM (
    SELECT sale.*, sale.version = earlier.version AS was_accepted
    FROM version_orders AS sale
    LEFT JOIN earlier_versions AS earlier USING (tx_id)
)
GROUP BY date_day, store_id
HAVING revenue_before <> revenue_after OR orders_before <> orders_after
