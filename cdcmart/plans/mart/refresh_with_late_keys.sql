SELECT song_code, word_code, artist_code, genre_code, word_count,
       greatest(first_dt, loadable_dt) AS entered_ts
FROM genre_facts
