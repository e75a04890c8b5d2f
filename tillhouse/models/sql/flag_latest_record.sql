SELECT cust_email, full_name, tier, updated_at, count(*) OVER (PARTITION BY cust_email) AS records
FROM stg_customers
QUALIFY is_latest
