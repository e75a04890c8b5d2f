SELECT * EXCLUDE (version)
FROM version_orders
WHERE version = 1
