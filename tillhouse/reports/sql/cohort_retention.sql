WITH joined AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM order_figures
    WHERE is_purchase AND is_identified
), sized AS (
    SELECT *,
        count(DISTINCT customer_id) OVER (PARTITION BY cohort_month, customer_type) AS cohort_size
    FROM joined
)
SELECT cohort_month, customer_type,
    date_diff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    sum(revenue)::DECIMAL(18, 2) AS purchase_revenue,
    active_customers / cohort_size AS retention
FROM sized
GROUP BY cohort_month, customer_type, months_since, cohort_size
