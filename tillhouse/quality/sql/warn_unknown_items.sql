SELECT tx_id, item_code
FROM stg_pos_order_items
ANTI JOIN stg_catalog USING (item_code)
