SELECT grouping(date_day) = 1 AS is_total, date_day,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS net_revenue,
    count(*) FILTER (is_purchase) AS orders,
    (
        (10 * sum(purchase_cents) // nullif(count(*) FILTER (is_purchase), 0))::BIGINT * 0.001
    )::DECIMAL(18, 2) AS average_order_value,
    coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
    coalesce(sum(units_returned), 0)::BIGINT AS units_returned
FROM order_figures
GROUP BY ROLLUP (date_day)
