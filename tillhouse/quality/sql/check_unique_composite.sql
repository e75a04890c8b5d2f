SELECT tx_id, item_code, count(*) AS occurrences
FROM fct_order_items
GROUP BY ALL
HAVING occurrences > 1
