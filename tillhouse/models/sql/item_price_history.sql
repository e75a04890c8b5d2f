SELECT item_code, valid_from,
    lead(valid_from) OVER (PARTITION BY item_code ORDER BY valid_from) AS valid_to, unit_price
FROM (
    SELECT *
    FROM (
        SELECT item_code, delivered_on AS valid_from, min(unit_price) AS unit_price
        FROM listed_lines
        WHERE delivered_on IS NOT NULL AND item_code <> '' AND unit_price IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY unit_price
        IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY item_code ORDER BY valid_from)
)
