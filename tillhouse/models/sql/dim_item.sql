SELECT coalesce(fallback.item_code, listed.item_code) AS item_code,
    coalesce(item_category, 'Unknown') AS item_category,
    if(listed.item_category IS NULL, 'Unknown', item_category_sub) AS item_category_sub,
    if(listed.item_category IS NULL, 0, unit_price)::DECIMAL(10, 2) AS unit_price
FROM stg_catalog AS listed
FULL JOIN (SELECT 'UNKNOWN_ITEM' AS item_code) AS fallback ON fallback.item_code = listed.item_code
