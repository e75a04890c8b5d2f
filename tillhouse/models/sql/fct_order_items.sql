-- The fraction is rounded half up in whole ten-thousandths.
SELECT tx_id, item_code, sale_timestamp, sale_timestamp::DATE AS date_day, customer_id, store_id,
    quantity, is_return, unit_price, line_revenue,
    (
        (20000 // count(*) OVER (PARTITION BY tx_id) + 1) // 2 * 0.0001
    )::DECIMAL(10, 4) AS order_fraction
FROM line_amounts
JOIN till_rows USING (tx_id)
