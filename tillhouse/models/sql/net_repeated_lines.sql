SELECT tx_id, item_code, delivered_on, TRY_CAST(sum(quantity) AS INTEGER) AS quantity
FROM till_tokens
GROUP BY ALL
