SELECT tx_id, sale_timestamp, date_day, customer_id, store_id,
    count(*)::INTEGER AS line_count,
    TRY_CAST(sum(quantity) AS INTEGER) AS unit_count,
    TRY_CAST(sum(line_revenue) AS DECIMAL(10, 2)) AS order_revenue,
    max(quantity) < 0 AS is_return_order
FROM fct_order_items
GROUP BY ALL
