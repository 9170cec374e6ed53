SELECT table_name, load_ts, key_1, key_2, count(*) AS row_count, count(DISTINCT rest) distinct_rows
FROM (
    SELECT 'songs' AS table_name, load_ts, msd_track_id AS key_1, mxm_track_id AS key_2,
           [msd_artist_name, msd_title, mxm_artist_name, mxm_title] AS rest
    FROM src_songs
    UNION ALL SELECT 'lyrics', load_ts, track_id, word, [word_count] FROM src_lyrics
    UNION ALL SELECT 'genres', load_ts, track_id, genre, [] FROM src_genres
    UNION ALL SELECT 'words', load_ts, stemmed, '', [unstemmed] FROM src_words
)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
