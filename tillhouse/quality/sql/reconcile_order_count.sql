SELECT *
FROM (
    SELECT count(DISTINCT tx_id) AS bronze_orders, (SELECT count(*) FROM fct_orders) AS gold_orders
    FROM till_rows
)
WHERE bronze_orders <> gold_orders
