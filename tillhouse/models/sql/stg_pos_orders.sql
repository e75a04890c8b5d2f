SELECT tx_id, sale_timestamp, customer_contact, contact_type, store_id, city, region
FROM till_rows
