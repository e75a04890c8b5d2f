-- Every transaction of the star with what it adds to each measure, and what it can be grouped by.
SELECT o.*, tier, customer_type, region, city, units_sold, units_returned,
    date_trunc('week', o.date_day)::DATE AS week_start_date,
    date_trunc('month', o.date_day)::DATE AS month_start,
    customer_type IN ('member', 'inferred') AS is_identified,
    coalesce(NOT is_return_order, false) AS is_purchase,
    coalesce(order_revenue, 0) AS revenue,
    if(is_purchase, (revenue::DECIMAL(18, 2) * 100)::BIGINT, 0) AS purchase_cents
FROM star_orders AS o
JOIN dim_customer USING (customer_id)
JOIN accepted_transactions USING (tx_id)
JOIN (
    SELECT tx_id, sum(greatest(quantity, 0)) AS units_sold,
        -sum(least(quantity, 0)) AS units_returned
    FROM star_lines
    GROUP BY ALL
) USING (tx_id)
