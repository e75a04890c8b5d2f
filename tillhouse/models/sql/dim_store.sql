SELECT store_id, city, region
FROM till_rows
GROUP BY ALL
