SELECT file_name, line_no, load_ts, source_name, reason, line_text
FROM parsed_lines
WHERE reason IS NOT NULL
