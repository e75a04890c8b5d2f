SELECT date_day, net_revenue, orders
FROM daily_summary
WHERE NOT is_total
