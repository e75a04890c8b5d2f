SELECT store_id, min(date_day) AS gap_start, max(date_day) AS gap_end,
    count(*)::INTEGER AS gap_days,
    gap_end = (SELECT max(date_day) FROM accepted_transactions) AS is_open
FROM (
    SELECT *, date_day - row_number() OVER (PARTITION BY store_id ORDER BY date_day)::INTEGER AS run
    FROM (
        SELECT store_id,
            opened + unnest(
                range((SELECT max(date_day) FROM accepted_transactions) - opened + 1)
            )::INTEGER AS date_day
        FROM (SELECT store_id, min(date_day) AS opened FROM accepted_transactions GROUP BY ALL)
        EXCEPT
        SELECT store_id, date_day FROM accepted_transactions
    )
)
GROUP BY store_id, run
HAVING gap_days >= 3
