SELECT item_code, item_category, item_category_sub, unit_price
FROM listed_lines
WHERE delivered_on IS NULL
