SELECT item_category,
    sum(revenue)::DECIMAL(18, 2) AS line_revenue,
    sum(purchase_fraction)::DECIMAL(18, 4) AS fractional_orders,
    100 * sum(purchase_fraction) / nullif(sum(sum(purchase_fraction)) OVER (), 0) AS order_share_pct
FROM line_figures
GROUP BY item_category
