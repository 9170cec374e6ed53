SELECT load_ts, song_code, change_type, artist_code, genre_code, song_title FROM song_feed
