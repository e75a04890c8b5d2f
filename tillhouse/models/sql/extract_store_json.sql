SELECT store_metadata AS raw_value, count(*) AS occurrences, store_id, city, region
FROM till_rows
GROUP BY ALL
