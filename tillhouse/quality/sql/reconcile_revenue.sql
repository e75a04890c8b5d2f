WITH priced AS (
    SELECT quantity,
        ifnull(unit_price, (SELECT max(unit_price) FROM dim_item WHERE item_code = 'UNKNOWN_ITEM'))
            AS price
    FROM stg_pos_order_items
    LEFT JOIN stg_catalog USING (item_code)
)
SELECT *
FROM (
    SELECT ifnull(sum(quantity * price::DECIMAL(24, 2)), 0)::DECIMAL(18, 2) AS silver_revenue,
        (SELECT ifnull(sum(order_revenue), 0)::DECIMAL(18, 2) FROM fct_orders) AS gold_revenue
    FROM priced
)
WHERE silver_revenue <> gold_revenue
