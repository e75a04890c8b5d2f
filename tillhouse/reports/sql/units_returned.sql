SELECT store_id, item_code,
    sum(returned)::BIGINT AS units_returned
FROM line_figures
GROUP BY ALL
