SELECT first_day + unnest(range(last_day - first_day + 1))::INTEGER AS date_day
FROM (
    SELECT min(sale_timestamp)::DATE AS first_day, max(sale_timestamp)::DATE AS last_day
    FROM till_rows
)
