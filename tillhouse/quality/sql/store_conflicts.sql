SELECT store_id, city, region, count(*) AS till_rows, min(sale_timestamp) AS first_seen,
    max(sale_timestamp) AS last_seen,
    row_number() OVER (
        PARTITION BY store_id ORDER BY count(*) DESC, city, region
    ) = 1 AS is_prevailing
FROM stg_pos_orders
WHERE store_id || city || region IS NOT NULL
GROUP BY store_id, city, region
QUALIFY count(*) OVER (PARTITION BY store_id) > 1
