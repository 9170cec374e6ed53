SELECT file_name, source_name, load_ts, count(*) AS line_count,
       CAST(sum(strlen(line_text) + 1) AS BIGINT) AS size_bytes,
       md5(string_agg(line_text || chr(10), '' ORDER BY line_no)) AS md5
FROM landed_lines
GROUP BY ALL
