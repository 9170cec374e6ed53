SELECT file_name, line_no, load_ts, source_name, fields[1] AS field_1, fields[2] AS field_2,
       fields[3] AS field_3, fields[4] AS field_4, fields[5] AS field_5, fields[6] AS field_6
FROM parsed_lines
WHERE line_no <> 1 AND reason IS NULL AND load_ts NOT IN (FROM aborted_loads)
