SELECT artist_code, count(DISTINCT song_code) AS songs, count(DISTINCT word_code) AS distinct_words,
       CAST(sum(word_count) AS BIGINT) AS total_count, total_count / songs AS avg_count_per_song
FROM facts
GROUP BY artist_code
