SELECT tx_id, order_revenue, sum(line_revenue)::DECIMAL(18, 2) AS line_total
FROM fct_orders
JOIN fct_order_items USING (tx_id)
GROUP BY ALL
HAVING line_total <> order_revenue
