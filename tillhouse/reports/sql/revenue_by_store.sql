SELECT store_id, net_revenue,
    row_number() OVER (ORDER BY net_revenue DESC, store_id)::INTEGER AS revenue_rank
FROM store_scorecard
