SELECT region, item_category,
    sum(revenue)::DECIMAL(18, 2) AS line_revenue
FROM line_figures
JOIN accepted_transactions USING (tx_id)
GROUP BY ALL
