SELECT cust_email, valid_from,
    lead(valid_from) OVER (PARTITION BY cust_email ORDER BY valid_from) AS valid_to, tier
FROM (
    SELECT *
    FROM (
        SELECT cust_email, updated_at AS valid_from,
            first(tier ORDER BY full_name NULLS LAST, tier) AS tier
        FROM loyalty_rows
        WHERE cust_email IS NOT NULL AND updated_at IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY cust_email ORDER BY valid_from)
)
