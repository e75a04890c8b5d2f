SELECT item_code, item_category, item_category_sub, unit_price
FROM (
    SELECT * FROM screen_catalog_rows WHERE verdict = 'accepted'
    UNION ALL
    SELECT 'UNKNOWN_ITEM', 'Unknown', 'Unknown', 0::DECIMAL(10, 2), 'default'
)
QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY verdict) = 1
