SELECT *
FROM (
    SELECT sum(TRY_CAST(number AS INTEGER))::BIGINT AS bronze_qty,
        (SELECT sum(quantity)::BIGINT FROM fct_order_items) AS gold_qty
    FROM (
        SELECT unnest(
            regexp_extract_all(items_sold, '(-?[0-9]+)[[:space:]]*[xX][[:space:]]', 1)
        ) AS number
        FROM till_feed
    )
)
WHERE bronze_qty IS DISTINCT FROM gold_qty
