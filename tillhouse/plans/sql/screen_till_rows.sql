SELECT raw_id AS tx_id, raw_time AS sale_timestamp, raw_contact AS customer_contact, items_sold,
    store_metadata, delivered_on,
    coalesce(fault, if(version = 1, 'accepted', 'superseded')) AS verdict
FROM inspected_till_rows
