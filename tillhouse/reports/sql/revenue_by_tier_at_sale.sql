SELECT coalesce(if(is_identified, period.tier, NULL), 'None') AS tier_at_sale,
    sale.tier AS current_tier,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue,
    count(*) FILTER (is_purchase) AS orders,
    (
        (10 * sum(purchase_cents) // nullif(count(*) FILTER (is_purchase), 0))::BIGINT * 0.001
    )::DECIMAL(18, 2) AS average_order_value
FROM order_figures AS sale
ASOF LEFT JOIN customer_tier_history AS period ON cust_email = customer_id
    AND sale_timestamp >= valid_from
GROUP BY ALL
