-- The lines that each sound version of a transaction would have in the star.
SELECT version, tx_id, item_code, sale_timestamp, date_day, customer_id, store_id,
    quantity, quantity < 0 AS is_return, unit_price,
    TRY_CAST(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(10, 2)) AS line_revenue,
    (
        (20000 // count(*) OVER (PARTITION BY tx_id, version) + 1) // 2 * 0.0001
    )::DECIMAL(10, 4) AS order_fraction
FROM (
    SELECT * EXCLUDE (sold_code, quantity), TRY_CAST(sum(quantity) AS INTEGER) AS quantity
    FROM version_tokens
    GROUP BY ALL
)
