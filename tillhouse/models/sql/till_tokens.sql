SELECT tx_id, delivered_on, unnest(tokens, recursive := true)
FROM till_rows
