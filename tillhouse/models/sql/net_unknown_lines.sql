SELECT tx_id, item_code, TRY_CAST(sum(quantity) AS INTEGER) AS quantity
FROM lookup_with_fallback
GROUP BY ALL
