SELECT song_code, word_code, song_title, artist_name, genre_name, word_name, word_count
FROM resolved_facts
JOIN artist_names USING (artist_code)
JOIN genre_names USING (genre_code)
JOIN word_names USING (word_code)
