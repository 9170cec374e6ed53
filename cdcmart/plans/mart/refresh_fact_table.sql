SELECT song_code, word_code, artist_code, genre_code, word_count
FROM merged_counts JOIN merged_songs USING (song_code)
