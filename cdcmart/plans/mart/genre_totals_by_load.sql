SELECT load_ts, coalesce(genre_code, 'ND') AS genre_code, count(DISTINCT track_id) AS songs,
       count(*) AS fact_rows, CAST(sum(word_count) AS BIGINT) AS total_count
FROM (
    SELECT load_ts, track_id, word, first(word_count ORDER BY dt DESC, word_count DESC) word_count
    FROM lyrics_versions JOIN song_starts USING (track_id) JOIN word_starts USING (word)
    JOIN all_loads ON greatest(dt, song_dt, word_dt) <= load_ts
    GROUP BY ALL
)
LEFT JOIN (
    SELECT load_ts, track_id, first(genre_code ORDER BY dt DESC, genre_code) AS genre_code
    FROM genre_versions JOIN all_loads ON dt <= load_ts
    GROUP BY ALL
) USING (load_ts, track_id)
GROUP BY 1, 2
