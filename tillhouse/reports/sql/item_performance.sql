SELECT item_code, item_category, item_category_sub,
    sum(sold)::BIGINT AS units_sold,
    sum(returned)::BIGINT AS units_returned,
    sum(revenue)::DECIMAL(18, 2) AS line_revenue,
    100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share_pct,
    sum(purchase_fraction)::DECIMAL(18, 4) AS fractional_orders,
    row_number() OVER (ORDER BY sum(revenue) DESC, item_code)::INTEGER AS revenue_rank
FROM line_figures
GROUP BY item_code, item_category, item_category_sub
