SELECT sold.tx_id, sold.item_code AS sold_code, ifnull(item.item_code, 'UNKNOWN_ITEM') AS item_code,
    sold.quantity
FROM stg_pos_order_items AS sold
LEFT JOIN dim_item AS item USING (item_code)
