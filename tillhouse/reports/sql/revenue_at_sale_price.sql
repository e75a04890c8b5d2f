SELECT l.item_code, month_start,
    sum(revenue)::DECIMAL(18, 2) AS current_revenue,
    coalesce(
        sum(quantity * coalesce(p.unit_price, l.unit_price)::DECIMAL(24, 2)), 0
    )::DECIMAL(18, 2) AS historic_revenue,
    (current_revenue - historic_revenue)::DECIMAL(18, 2) AS overstatement,
    count(*) - count(valid_from) AS lines_without_history
FROM line_figures AS l
ASOF LEFT JOIN item_price_history AS p ON p.item_code = l.item_code AND date_day >= valid_from
GROUP BY l.item_code, month_start
