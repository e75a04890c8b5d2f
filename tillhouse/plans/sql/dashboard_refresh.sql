SELECT report, page, row_count, control_total::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'kpi_overview', 'overview', count(*), coalesce(sum(net_revenue), 0) FROM kpi_overview
    UNION ALL SELECT 'revenue_by_store', 'overview', count(*), coalesce(sum(net_revenue), 0)
        FROM revenue_by_store
    UNION ALL SELECT 'category_mix', 'items', count(*), coalesce(sum(line_revenue), 0)
        FROM category_mix
    UNION ALL SELECT 'item_performance', 'items', count(*), coalesce(sum(line_revenue), 0)
        FROM item_performance
    UNION ALL SELECT 'top_items', 'items', count(*), NULL FROM top_items
    UNION ALL SELECT 'store_orders_aov', 'stores', count(*), NULL FROM store_orders_aov
    UNION ALL SELECT 'store_category_matrix', 'stores', count(*), NULL FROM store_category_matrix
    UNION ALL SELECT 'daily_revenue', 'daily', count(*), coalesce(sum(net_revenue), 0)
        FROM daily_revenue
    UNION ALL SELECT 'daily_store_revenue', 'daily', count(*), coalesce(sum(net_revenue), 0)
        FROM daily_store_revenue
    UNION ALL SELECT 'daily_summary', 'daily', count(*), coalesce(sum(net_revenue), 0)
        FROM daily_summary
    UNION ALL SELECT 'tier_performance', 'customers', count(*), coalesce(sum(net_revenue), 0)
        FROM tier_performance
    UNION ALL SELECT 'orders_by_customer_type', 'customers', count(*), NULL
        FROM orders_by_customer_type
    UNION ALL SELECT 'tier_breakdown', 'customers', count(*), coalesce(sum(net_revenue), 0)
        FROM tier_breakdown
    UNION ALL SELECT 'top_customers', 'customers', count(*), coalesce(sum(net_revenue), 0)
        FROM top_customers
) AS reports (report, page, row_count, control_total)
