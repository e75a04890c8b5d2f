SELECT *,
    (
        1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ()
    )::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT customer_id,
        (
            (SELECT max(date_day) FROM star_orders) - max(date_day) FILTER (is_purchase)
        )::INTEGER AS recency_days,
        count(*) FILTER (is_purchase) AS orders,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue
    FROM order_figures
    WHERE is_identified
    GROUP BY customer_id
)
WHERE orders > 0
