SELECT date_day,
    strftime(date_day, '%Y')::INTEGER AS year,
    strftime(date_day, '%m')::INTEGER AS month,
    strftime(date_day, '%B') AS month_name,
    date_day - strftime(date_day, '%u')::INTEGER + 1 AS week_start_date,
    strftime(date_day, '%u')::INTEGER AS day_of_week,
    strftime(date_day, '%A') AS day_name,
    day_of_week > 5 AS is_weekend
FROM date_spine
