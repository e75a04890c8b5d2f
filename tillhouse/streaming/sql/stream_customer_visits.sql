SELECT customer_id, store_id, min(sale_timestamp) AS visit_start, max(sale_timestamp) AS visit_end,
    count(*) AS tickets
FROM (
    SELECT *,
        count(*) FILTER (opens_visit) OVER (
            PARTITION BY customer_id, store_id ORDER BY sale_timestamp
        ) AS visit
    FROM (
        SELECT *, sale_timestamp - INTERVAL 30 MINUTES > lag(sale_timestamp) OVER (
            PARTITION BY customer_id, store_id ORDER BY sale_timestamp
        ) AS opens_visit
        FROM (
            SELECT DISTINCT tx_id, sale_timestamp, customer_id, store_id
            FROM sound_till_rows
            WHERE contact_type = 'email'
        )
    )
)
GROUP BY customer_id, store_id, visit
