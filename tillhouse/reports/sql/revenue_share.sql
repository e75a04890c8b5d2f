SELECT item_category, line_revenue,
    100 * line_revenue / nullif(sum(line_revenue) OVER (), 0) AS revenue_share_pct
FROM category_mix
