SELECT *
FROM star_lines
WHERE date_day BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
    AND store_id IN (SELECT store_id FROM accepted_transactions WHERE region IN ('QA1', 'QB2'))
    AND customer_id IN (
        SELECT customer_id FROM dim_customer WHERE customer_type IN ('member', 'inferred')
    )
    AND item_code IN (
        SELECT item_code FROM ensure_default_member WHERE item_category IN ('Brews', 'Bakes')
    )
