SELECT customer_id, full_name, tier, customer_type, net_revenue,
    row_number() OVER (ORDER BY net_revenue DESC, customer_id)::INTEGER AS spend_rank
FROM (
    SELECT customer_id, sum(revenue)::DECIMAL(18, 2) AS net_revenue
    FROM order_figures
    WHERE is_identified
    GROUP BY ALL
)
JOIN dim_customer USING (customer_id)
QUALIFY spend_rank <= 5
