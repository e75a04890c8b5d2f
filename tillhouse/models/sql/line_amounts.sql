SELECT tx_id, item_code, quantity, quantity < 0 AS is_return, unit_price,
    TRY_CAST(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(10, 2)) AS line_revenue
FROM net_unknown_lines
JOIN dim_item USING (item_code)
