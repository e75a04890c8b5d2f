SELECT store_id, date_trunc('hour', sale_timestamp) AS hour_start,
    count(DISTINCT (tx_id, version)) AS tickets,
    sum(quantity)::BIGINT AS net_units,
    sum(quantity * unit_price::DECIMAL(24, 2))::DECIMAL(18, 2) AS net_revenue
FROM version_tokens
SEMI JOIN (
    SELECT tx_id, min(version) AS version
    FROM sound_till_rows
    GROUP BY tx_id, sale_timestamp, store_id, items_sold
) USING (tx_id, version)
GROUP BY ALL
