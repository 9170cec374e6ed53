SELECT load_ts, source_name, count(DISTINCT file_name) AS files,
       count(*) FILTER (line_no <> 1) AS data_lines, count(reason) AS bad_lines,
       load_ts IN (FROM aborted_loads) AS load_aborts
FROM (SELECT DISTINCT load_ts, w.source_name FROM landed_lines, source_widths w)
LEFT JOIN parsed_lines USING (load_ts, source_name)
GROUP BY load_ts, source_name
