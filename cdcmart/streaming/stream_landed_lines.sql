SELECT file_name, source_name, count(*) FILTER (line_no <> 1 AND reason IS NULL) AS good_lines,
       count(reason) AS bad_lines
FROM parsed_lines
GROUP BY ALL
