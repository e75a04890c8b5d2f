SELECT customer_id, customer_type, tier,
    (SELECT count(*) FROM loyalty_rows WHERE cust_email = c.cust_email) AS loyalty_records,
    (SELECT count(DISTINCT raw_email) FROM loyalty_rows WHERE cust_email = c.cust_email)
        AS raw_spellings,
    (SELECT count(*) FROM fct_orders WHERE customer_id = c.customer_id AND NOT is_return_order)
        AS orders,
    (SELECT coalesce(sum(order_revenue), 0) FROM fct_orders WHERE customer_id = c.customer_id)
        ::DECIMAL(18, 2) AS net_revenue
FROM dim_customer AS c
