SELECT table_name, load_ts, if(list_count(f) < len(f), 'null_value', 'bad_count') AS reason,
       f[1] AS field_1, f[2] AS field_2, f[3] AS field_3,
       f[4] AS field_4, f[5] AS field_5, f[6] AS field_6
FROM (
    SELECT 'lyrics' AS table_name, load_ts, [track_id, word, word_count] AS f FROM src_lyrics
    UNION ALL SELECT 'words', load_ts, [stemmed, unstemmed] FROM src_words
    UNION ALL SELECT 'genres', load_ts, [track_id, genre] FROM src_genres
    UNION ALL SELECT 'songs', load_ts, [*COLUMNS(* EXCLUDE (load_ts))] FROM src_songs
)
WHERE list_count(f) < len(f)
   OR table_name = 'lyrics' AND NOT regexp_full_match(f[3], '[+-]?[0-9]{1,18}')
