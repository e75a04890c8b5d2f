SELECT store_id, orders, average_order_value
FROM store_scorecard
