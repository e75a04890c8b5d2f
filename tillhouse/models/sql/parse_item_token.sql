SELECT piece AS raw_value, count(*) AS occurrences, token.quantity, token.item_code
FROM (SELECT unnest(string_split(items_sold, '|')) AS piece, unnest(tokens) AS token FROM till_rows)
GROUP BY ALL
