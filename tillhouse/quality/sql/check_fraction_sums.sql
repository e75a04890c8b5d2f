SELECT tx_id, sum(order_fraction)::DECIMAL(18, 4) AS total_fraction
FROM fct_order_items
GROUP BY ALL
HAVING total_fraction NOT BETWEEN 0.999 AND 1.001
