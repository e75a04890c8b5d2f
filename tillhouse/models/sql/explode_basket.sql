SELECT tx_id, generate_subscripts(pieces, 1)::INTEGER AS token_no,
    trim(unnest(pieces), ' ') AS token
FROM (SELECT trim(tx_id, ' ') AS tx_id, string_split(items_sold, '|') AS pieces FROM till_feed)
