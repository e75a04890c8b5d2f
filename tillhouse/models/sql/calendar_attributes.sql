SELECT *
FROM (
    SELECT sale_timestamp::DATE AS date_day, count(*) AS till_rows FROM stg_pos_orders GROUP BY ALL
)
JOIN dim_date USING (date_day)
