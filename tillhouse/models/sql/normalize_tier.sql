SELECT raw_tier AS raw_value, count(*) AS occurrences, tier
FROM loyalty_rows
GROUP BY ALL
