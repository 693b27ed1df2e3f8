SELECT source_name, fields, extract_date
FROM delivered_lines
WHERE reason IS NULL AND NOT file_refused
