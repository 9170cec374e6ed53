SELECT song_code, artist_code, song_title, coalesce(g.genre_code, 'ND') AS genre_code,
       dt AS version_dt
FROM merged_songs LEFT JOIN newest_genres g USING (song_code)
