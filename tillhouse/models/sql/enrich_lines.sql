SELECT tx_id, item_code, sale_timestamp, customer_id, store_id, quantity, unit_price
FROM star_lines
