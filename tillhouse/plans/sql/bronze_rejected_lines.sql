SELECT file_id, line_no, source_name, line_text, reason, column_name, file_refused
FROM delivered_lines
WHERE reason IS NOT NULL
