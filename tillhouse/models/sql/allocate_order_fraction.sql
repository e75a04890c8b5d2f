SELECT tx_id, item_code, order_fraction
FROM star_lines
