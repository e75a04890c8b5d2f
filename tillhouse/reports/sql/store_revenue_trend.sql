WITH filled AS (
    SELECT store_id, date_day, coalesce(net_revenue, 0) AS net_revenue
    FROM (
        SELECT store_id,
            min(date_day) + unnest(range(max(date_day) - min(date_day) + 1))::INTEGER AS date_day
        FROM daily_store_revenue
        GROUP BY store_id
    )
    LEFT JOIN daily_store_revenue USING (store_id, date_day)
), summed AS (
    SELECT *,
        sum(net_revenue) OVER (
            PARTITION BY store_id ORDER BY date_day RANGE INTERVAL 6 DAYS PRECEDING
        )::DECIMAL(18, 2) AS revenue_7d,
        sum(net_revenue) OVER (
            PARTITION BY store_id, last_day(date_day) ORDER BY date_day
        )::DECIMAL(18, 2) AS revenue_mtd
    FROM filled
)
SELECT summed.*,
    100 * (
        summed.revenue_7d - earlier.revenue_7d
    ) / nullif(abs(earlier.revenue_7d), 0) AS week_change_pct
FROM summed
LEFT JOIN summed AS earlier ON earlier.store_id = summed.store_id
    AND earlier.date_day = summed.date_day - 7
