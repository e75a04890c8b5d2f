SELECT date_day, store_id, coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue
FROM order_figures
GROUP BY ALL
