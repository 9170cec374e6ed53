WITH moment AS (SELECT TIMESTAMPTZ '2025-03-05 00:00:00+00')
SELECT track_id AS song_code, word AS word_code, artist_code,
       coalesce(genre_code, 'ND') AS genre_code, word_count, dt AS count_dt
FROM (SELECT * FROM lyrics_versions WHERE dt <= (FROM moment)
      QUALIFY 1 = row_number() OVER (PARTITION BY track_id, word ORDER BY dt DESC, word_count DESC))
JOIN (SELECT msd_track_id AS track_id, first(artist_code ORDER BY dt DESC, artist_code) artist_code
      FROM song_versions WHERE dt <= (FROM moment) GROUP BY 1) USING (track_id)
LEFT JOIN (SELECT track_id, first(genre_code ORDER BY dt DESC, genre_code) AS genre_code
           FROM genre_versions WHERE dt <= (FROM moment) GROUP BY 1) USING (track_id)
WHERE word IN (SELECT word FROM word_starts WHERE word_dt <= (FROM moment))
