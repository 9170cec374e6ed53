SELECT song_code, word_code, artist_code, genre_code, word_count FROM genre_facts
