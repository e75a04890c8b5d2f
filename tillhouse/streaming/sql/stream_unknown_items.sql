SELECT store_id, sold_code AS item_code, count(*) AS tokens, sum(quantity)::BIGINT AS net_units,
    min(sale_timestamp) AS first_sold_at, max(sale_timestamp) AS last_sold_at
FROM version_tokens
ANTI JOIN stg_catalog ON stg_catalog.item_code = sold_code
GROUP BY store_id, sold_code
