SELECT feed, file_name, text AS record_text, width AS expected_fields,
    len(fields)::INTEGER AS actual_fields
FROM vendor_lines
WHERE is_bad AND NOT is_header
