SELECT store_id, count(*) AS transactions,
    count(*) FILTER (delay > 7) AS late_transactions,
    count(*) FILTER (deliveries > 1) AS resent_transactions,
    max(delay) AS max_delay_days,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_days
FROM (
    SELECT arg_min(store_id, version) AS store_id,
        (min(delivered_on) - arg_min(date_day, version))::INTEGER AS delay,
        count(DISTINCT delivered_on) AS deliveries
    FROM sound_till_rows
    GROUP BY tx_id
)
GROUP BY store_id
