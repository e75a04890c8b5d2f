WITH declared AS (
    SELECT feed, table_name, unnest(names) AS column_name
    FROM (VALUES
        ('catalog', 'brz_catalog', ['item_code', 'description', 'unit_price']),
        ('loyalty', 'brz_customers', ['cust_email', 'full_name', 'tier', 'updated_at']),
        (
            'till', 'brz_pos_system',
            ['tx_id', 'sale_timestamp', 'customer_contact', 'items_sold', 'store_metadata']
        )
    ) AS feeds (feed, table_name, names)
), cells AS (
    SELECT feed, line_no, unnest(header) AS column_name, unnest(cells) AS cell
    FROM loaded_lines
    WHERE NOT is_header
)
SELECT table_name, column_name, count(line_no) AS row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, coalesce(sum(length(cell)), 0)::BIGINT AS total_chars
FROM declared
LEFT JOIN cells USING (feed, column_name)
GROUP BY table_name, column_name
