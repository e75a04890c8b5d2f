SELECT customer_type, count(*) FILTER (is_purchase) AS orders,
    100 * orders / nullif(sum(orders) OVER (), 0) AS order_share_pct
FROM order_figures
GROUP BY customer_type
