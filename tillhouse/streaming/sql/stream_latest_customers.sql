SELECT * RENAME (records AS records_seen)
FROM flag_latest_record
