SELECT cust_email, full_name, tier, updated_at,
    if(cust_email IS NULL, false, row_number() OVER newest_first = 1) AS is_latest
FROM loyalty_rows
WINDOW newest_first AS (
    PARTITION BY cust_email ORDER BY updated_at DESC NULLS LAST, full_name NULLS LAST, tier
)
