SELECT relation, missing_value, count(*) AS orphan_rows, min(load_ts) AS first_orphan_ts,
       max(load_ts) AS last_orphan_ts, parent_ts
FROM (
    SELECT 'lyrics_song' AS relation, track_id AS missing_value, load_ts, song_dt AS parent_ts
    FROM valid_lyrics LEFT JOIN song_starts USING (track_id)
    UNION ALL
    SELECT 'lyrics_word', word, load_ts, word_dt
    FROM valid_lyrics LEFT JOIN word_starts USING (word)
    UNION ALL
    SELECT 'genre_song', track_id, load_ts, song_dt
    FROM valid_genres LEFT JOIN song_starts USING (track_id)
)
WHERE (parent_ts <= load_ts) IS NOT TRUE
GROUP BY ALL
