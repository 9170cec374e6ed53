WITH cells AS (
    SELECT 'songs' AS table_name, * FROM src_songs
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (load_ts))))
    UNION ALL SELECT 'lyrics', * FROM src_lyrics
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (load_ts))))
    UNION ALL SELECT 'words', * FROM src_words
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (load_ts))))
    UNION ALL SELECT 'genres', * FROM src_genres
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (load_ts))))
)
SELECT table_name, load_ts, column_name, count(*) AS row_count,
       count(*) - count(v) AS null_values,
       count(*) FILTER (length(v) > 255) AS overlong_values,
       count(*) FILTER (column_name = 'word_count' AND NOT regexp_full_match(v, '[+-]?[0-9]{1,18}'))
           AS bad_numbers,
       CAST(max(length(v)) AS INTEGER) AS max_length,
       null_values + overlong_values + bad_numbers = 0 AS passed
FROM cells
GROUP BY 1, 2, 3
