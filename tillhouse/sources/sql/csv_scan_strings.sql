SELECT file_name, cells[1] AS tx_id, cells[2] AS sale_timestamp, cells[3] AS customer_contact,
    cells[4] AS items_sold, cells[5] AS store_metadata
FROM loaded_lines
WHERE feed = 'till' AND NOT is_header
