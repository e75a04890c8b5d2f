WITH standing AS (
    SELECT tx_id, min(version) FILTER (delivered_on <> DATE '2026-03-02') AS left_over,
        coalesce(left_over, 1) AS shown
    FROM sound_till_rows
    GROUP BY tx_id
)
SELECT version_orders.* EXCLUDE (version), delivered_on,
    CASE WHEN left_over = 1 THEN 'unchanged' WHEN left_over > 1 THEN 'restored' ELSE 'removed' END
        AS action
FROM version_orders
JOIN sound_till_rows USING (tx_id, version)
JOIN standing USING (tx_id)
WHERE version = shown
