SELECT tier, net_revenue, average_order_value
FROM tier_breakdown
WHERE row_level = 'tier'
