-- The tokens of every sound till row, with the accepted item they are booked to and its price.
SELECT booked.*, item.unit_price
FROM (
    SELECT token.* EXCLUDE (item_code), token.item_code AS sold_code,
        ifnull(listed.item_code, 'UNKNOWN_ITEM') AS item_code
    FROM (
        SELECT tx_id, version, sale_timestamp, date_day, customer_id, store_id,
            unnest(tokens, recursive := true)
        FROM sound_till_rows
    ) AS token
    LEFT JOIN ensure_default_member AS listed ON listed.item_code = token.item_code
) AS booked
JOIN ensure_default_member AS item ON item.item_code = booked.item_code
