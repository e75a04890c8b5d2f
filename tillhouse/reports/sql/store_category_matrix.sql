SELECT store_id,
    sum(if(item_category = 'Brews', revenue, 0))::DECIMAL(18, 2) AS brews,
    sum(if(item_category = 'Chillers', revenue, 0))::DECIMAL(18, 2) AS chillers,
    sum(if(item_category = 'Bakes', revenue, 0))::DECIMAL(18, 2) AS bakes,
    sum(if(item_category = 'Meals', revenue, 0))::DECIMAL(18, 2) AS meals,
    sum(if(item_category = 'Beans', revenue, 0))::DECIMAL(18, 2) AS beans,
    sum(if(item_category = 'Gear', revenue, 0))::DECIMAL(18, 2) AS gear,
    sum(if(item_category = 'Unknown', revenue, 0))::DECIMAL(18, 2) AS unknown_category,
    (
        sum(revenue) - brews - chillers - bakes - meals - beans - gear - unknown_category
    )::DECIMAL(18, 2) AS other_category
FROM line_figures
GROUP BY store_id
