SELECT line.*
FROM vendor_lines AS line
JOIN repair_feed_files USING (feed, file_name)
WHERE status = 'loaded'
