-- Every basket with every frequent set that it contains, grown one item at a time.
WITH RECURSIVE contained AS (
    SELECT tx_id, item_code AS item_set, item_code AS last_item, 1 AS set_size,
        item_baskets AS baskets, all_baskets
    FROM basket_items
    WHERE baskets >= 8 AND 1000 * baskets >= all_baskets
    UNION ALL
    SELECT tx_id, item_set || '|' || item_code, item_code, set_size + 1,
        count(*) OVER (PARTITION BY item_set, item_code) AS together, contained.all_baskets
    FROM contained
    JOIN basket_items USING (tx_id)
    WHERE item_code > last_item
    QUALIFY together >= 8 AND 1000 * together >= contained.all_baskets
)
SELECT DISTINCT item_set, set_size, baskets, baskets / all_baskets AS support
FROM contained
