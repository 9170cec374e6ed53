SELECT track_id, min(load_ts) AS lyrics_ts, song_dt AS song_ts,
       CASE WHEN song_dt IS NULL THEN 'waiting' WHEN song_dt > min(load_ts) THEN 'late'
            ELSE 'on_time' END AS status,
       count(DISTINCT word) AS words
FROM valid_lyrics LEFT JOIN song_starts USING (track_id)
GROUP BY track_id, song_dt
