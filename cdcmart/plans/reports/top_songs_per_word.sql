SELECT word_code, song_code,
       CAST(row_number() OVER (PARTITION BY word_code ORDER BY word_count DESC, song_code)
            AS INTEGER) AS song_rank,
       artist_code, word_count
FROM facts
QUALIFY song_rank <= 10
