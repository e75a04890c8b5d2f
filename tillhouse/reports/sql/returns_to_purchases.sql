SELECT back.tx_id, back.item_code, back.customer_id, back.returned AS units_returned,
    bought.tx_id AS purchase_tx_id,
    (back.date_day - bought.date_day)::INTEGER AS days_since_purchase,
    back.store_id = bought.store_id AS same_store
FROM line_figures AS back
LEFT JOIN star_lines AS bought
    ON bought.customer_id = back.customer_id AND bought.item_code = back.item_code
    AND bought.quantity > 0 AND bought.sale_timestamp < back.sale_timestamp
WHERE back.is_return AND back.is_identified AND back.item_code <> 'UNKNOWN_ITEM'
QUALIFY row_number() OVER (
    PARTITION BY back.tx_id, back.item_code ORDER BY bought.sale_timestamp DESC, bought.tx_id DESC
) = 1
