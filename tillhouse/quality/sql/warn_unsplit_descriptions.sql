SELECT * EXCLUDE (unit_price)
FROM stg_catalog
WHERE item_code <> 'UNKNOWN_ITEM' AND item_category = 'Unknown'
