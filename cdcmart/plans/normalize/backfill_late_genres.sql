SELECT song_code, s.genre_code AS old_genre_code, g.genre_code AS new_genre_code, genre_dt
FROM merged_songs s JOIN newest_genres g USING (song_code)
WHERE s.genre_code <> g.genre_code
