SELECT tx_id, item_code FROM till_tokens WHERE quantity > 0
INTERSECT
SELECT tx_id, item_code FROM till_tokens WHERE quantity < 0
