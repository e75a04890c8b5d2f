WITH raw AS (
    SELECT tx_id, count(*) AS sent,
        bool_or(items_sold IS NULL OR len([t FOR t IN tokens IF t.quantity IS NULL]) > 0) AS is_bad,
        sum(list_sum([
            TRY_CAST(n AS INTEGER)
            FOR n IN regexp_extract_all(items_sold, '(-?[0-9]+)[[:space:]]*[xX][[:space:]]', 1)
        ])) AS quantity
    FROM till_rows
    GROUP BY ALL
), valued AS (
    SELECT tx_id, sum(quantity * ifnull(
        unit_price, (SELECT max(unit_price) FROM dim_item WHERE item_code = 'UNKNOWN_ITEM')
    )::DECIMAL(24, 2)) AS revenue
    FROM stg_pos_order_items
    LEFT JOIN stg_catalog USING (item_code)
    GROUP BY tx_id
), booked AS (
    SELECT tx_id, sum(quantity) AS quantity,
        bool_or(item_code IN (SELECT item_code FROM dim_item GROUP BY ALL HAVING count(*) > 1))
            AS has_repeated_code
    FROM fct_order_items
    GROUP BY tx_id
), ordered AS (
    SELECT tx_id, count(*) AS orders, sum(order_revenue) AS revenue FROM fct_orders GROUP BY ALL
)
SELECT raw.tx_id,
    CASE
        WHEN raw.tx_id IS NULL THEN 'missing_id'
        WHEN sent > 1 THEN 'repeated_id'
        WHEN is_bad THEN 'bad_basket'
        WHEN has_repeated_code THEN 'repeated_code'
        ELSE 'other'
    END AS cause,
    sent AS till_rows,
    (raw.tx_id IS NOT NULL)::BIGINT AS bronze_orders, ifnull(orders, 0) AS gold_orders,
    ifnull(raw.quantity, 0)::BIGINT AS bronze_qty, ifnull(booked.quantity, 0)::BIGINT AS gold_qty,
    ifnull(valued.revenue, 0)::DECIMAL(18, 2) AS silver_revenue,
    ifnull(ordered.revenue, 0)::DECIMAL(18, 2) AS gold_revenue
FROM raw
LEFT JOIN valued ON valued.tx_id IS NOT DISTINCT FROM raw.tx_id
LEFT JOIN booked ON booked.tx_id = raw.tx_id
LEFT JOIN ordered ON ordered.tx_id = raw.tx_id
WHERE bronze_orders <> gold_orders OR bronze_qty <> gold_qty OR silver_revenue <> gold_revenue
