SELECT genre_code, count(*) AS fact_rows, CAST(sum(word_count) AS BIGINT) AS total_count,
       count(DISTINCT song_code) AS songs, count(DISTINCT artist_code) AS artists,
       count(DISTINCT word_code) AS distinct_words,
       songs / (SELECT count(DISTINCT song_code) FROM facts) AS song_share
FROM genre_facts
GROUP BY genre_code
