-- Every line of the star with what it adds to each measure, and what it can be grouped by.
SELECT l.*, item_category, item_category_sub, tier, month_start, is_identified,
    greatest(quantity, 0) AS sold, -least(quantity::BIGINT, 0) AS returned,
    coalesce(line_revenue, 0) AS revenue,
    if(is_purchase, order_fraction, 0) AS purchase_fraction
FROM star_lines AS l
JOIN ensure_default_member USING (item_code)
JOIN order_figures USING (tx_id)
