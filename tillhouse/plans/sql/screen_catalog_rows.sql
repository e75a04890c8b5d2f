SELECT * EXCLUDE (fault), coalesce(fault, if(
    row_number() OVER (
        PARTITION BY item_code, fault ORDER BY unit_price, item_category, item_category_sub
    ) = 1,
    'accepted', 'superseded'
)) AS verdict
FROM (
    SELECT *, CASE
        WHEN coalesce(item_code, '') = '' THEN 'missing_code'
        WHEN item_category_sub IS NULL THEN 'missing_description'
        WHEN unit_price IS NULL THEN 'bad_price'
    END AS fault
    FROM stg_catalog
)
