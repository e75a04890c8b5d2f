SELECT *
FROM dim_customer
WHERE customer_type <> 'inferred'
