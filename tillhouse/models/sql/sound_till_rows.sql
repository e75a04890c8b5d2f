SELECT *, sale_timestamp::DATE AS date_day
FROM inspected_till_rows
WHERE fault IS NULL
