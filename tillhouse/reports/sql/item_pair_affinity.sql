SELECT a.item_code AS item_a, b.item_code AS item_b, count(*) AS baskets,
    baskets / min(a.item_baskets) AS confidence_a_to_b,
    baskets / min(b.item_baskets) AS confidence_b_to_a,
    baskets * min(a.all_baskets) / min(a.item_baskets * b.item_baskets) AS lift
FROM basket_items AS a
JOIN basket_items AS b ON a.tx_id = b.tx_id AND a.item_code < b.item_code
GROUP BY a.item_code, b.item_code
HAVING baskets >= 2
