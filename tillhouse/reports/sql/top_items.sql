SELECT item_code, item_category_sub, units_sold,
    row_number() OVER (ORDER BY units_sold DESC, item_code)::INTEGER AS units_rank
FROM item_performance
QUALIFY units_rank <= 5
