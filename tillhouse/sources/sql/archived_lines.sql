SELECT feed, header, len(header)::INTEGER AS width, file_name, line_no,
    if(ends_with(line_text, chr(13)), left(line_text, -1), line_text) AS text
FROM (
    SELECT 'catalog' AS feed, ['item_code', 'description', 'unit_price'] AS header, *
    FROM catalog_csv
    UNION ALL
    SELECT 'loyalty', ['cust_email', 'full_name', 'tier', 'updated_at'], * FROM loyalty_csv
    UNION ALL
    SELECT 'till', ['tx_id', 'sale_timestamp', 'customer_contact', 'items_sold', 'store_metadata'],
        *
    FROM till_csv
)
