SELECT item_category, date_day,
    sum(sold)::BIGINT AS units_sold
FROM line_figures
GROUP BY ALL
