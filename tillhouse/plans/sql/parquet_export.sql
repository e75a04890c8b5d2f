SELECT table_name, row_number() OVER (ORDER BY table_name)::INTEGER AS export_order, row_count,
    column_names
FROM (
    SELECT 'dim_customer' AS table_name, count(*) AS row_count,
        'customer_id,cust_email,full_name,tier,updated_at,customer_type' AS column_names
    FROM dim_customer
    WHERE customer_type <> 'inferred'
        OR customer_id IN (SELECT customer_id FROM accepted_transactions)
    UNION ALL
    SELECT 'dim_date', coalesce(max(date_day) - min(date_day) + 1, 0),
        'date_day,year,month,month_name,week_start_date,day_of_week,day_name,is_weekend'
    FROM accepted_transactions
    UNION ALL
    SELECT 'dim_item', count(*), 'item_code,item_category,item_category_sub,unit_price'
    FROM ensure_default_member
    UNION ALL
    SELECT 'dim_store', count(DISTINCT (store_id, city, region)), 'store_id,city,region'
    FROM accepted_transactions
    UNION ALL
    SELECT 'fct_order_items', count(*),
        'tx_id,item_code,sale_timestamp,date_day,customer_id,store_id,'
            || 'quantity,is_return,unit_price,line_revenue,order_fraction'
    FROM star_lines
    UNION ALL
    SELECT 'fct_orders', count(*),
        'tx_id,sale_timestamp,date_day,customer_id,store_id,'
            || 'line_count,unit_count,order_revenue,is_return_order'
    FROM star_orders
)
