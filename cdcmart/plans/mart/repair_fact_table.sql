SELECT song_code, word_code, f.artist_code, f.genre_code, f.word_count,
       if(m.word_count IS NULL, 'restored', 'genre_changed') AS repair
FROM genre_facts f
JOIN merged_songs s USING (song_code)
LEFT JOIN merged_counts m USING (song_code, word_code)
WHERE m.word_count IS NULL OR s.genre_code <> f.genre_code
