SELECT raw_description AS raw_value, count(*) AS occurrences, item_category, item_category_sub
FROM listed_lines
GROUP BY ALL
