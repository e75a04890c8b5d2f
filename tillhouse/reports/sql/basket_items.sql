SELECT tx_id, item_code, count(*) OVER (PARTITION BY item_code) AS item_baskets,
    count(DISTINCT tx_id) OVER () AS all_baskets
FROM star_lines
WHERE quantity > 0 AND item_code <> 'UNKNOWN_ITEM'
