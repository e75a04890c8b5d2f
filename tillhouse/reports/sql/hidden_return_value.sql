SELECT item_code, count(*) AS transactions, sum(hidden)::BIGINT AS hidden_units,
    (hidden_units * min(unit_price)::DECIMAL(24, 2))::DECIMAL(18, 2) AS hidden_value
FROM (
    SELECT tx_id, item_code, unit_price,
        least(sum(greatest(quantity, 0)), -sum(least(quantity, 0))) AS hidden
    FROM version_tokens
    WHERE version = 1
    GROUP BY ALL
)
WHERE hidden > 0
GROUP BY item_code
