SELECT track_id, word, word_count, dt AS insert_dt,
       CASE WHEN song_dt <= dt THEN 'word' WHEN word_dt <= dt THEN 'song' ELSE 'both' END missing,
       CASE WHEN song_dt > word_dt THEN song_dt WHEN song_dt <= word_dt THEN word_dt END loadable_ts
FROM lyrics_versions LEFT JOIN song_starts USING (track_id) LEFT JOIN word_starts USING (word)
WHERE (song_dt <= dt AND word_dt <= dt) IS NOT TRUE
