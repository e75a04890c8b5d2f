WITH weekdays AS (
    SELECT day_of_week, count(*) AS days
    FROM dim_date
    WHERE date_day BETWEEN (SELECT min(date_day) FROM star_orders)
        AND (SELECT max(date_day) FROM star_orders)
    GROUP BY ALL
)
SELECT hours.*, orders / days AS orders_per_day,
    row_number() OVER (
        PARTITION BY store_id, day_of_week ORDER BY orders DESC, sale_hour
    ) = 1 AS is_peak
FROM (
    SELECT store_id, isodow(date_day)::INTEGER AS day_of_week,
        hour(sale_timestamp)::INTEGER AS sale_hour,
        count(*) FILTER (is_purchase) AS orders,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue
    FROM order_figures
    GROUP BY ALL
) AS hours
JOIN weekdays USING (day_of_week)
