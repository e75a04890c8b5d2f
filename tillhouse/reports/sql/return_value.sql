SELECT store_id, item_category,
    sum(if(is_return, 0, revenue))::DECIMAL(18, 2) AS sold_value,
    sum(if(is_return, -revenue, 0))::DECIMAL(18, 2) AS return_value,
    sum(returned)::BIGINT AS units_returned,
    100 * return_value / nullif(sold_value, 0) AS return_rate_pct
FROM line_figures
GROUP BY store_id, item_category
