SELECT load_ts, song_code, word_code, change_type, artist_code, genre_code, word_count
FROM view_feed
