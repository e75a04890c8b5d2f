SELECT tier, item_category,
    sum(purchase_fraction)::DECIMAL(18, 4) AS fractional_orders
FROM line_figures
GROUP BY ALL
