SELECT isodow(date_day)::INTEGER AS day_of_week, strftime(date_day, '%A') AS day_name,
    count(*) FILTER (is_purchase) AS orders
FROM order_figures
GROUP BY ALL
