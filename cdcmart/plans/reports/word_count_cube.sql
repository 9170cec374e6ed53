SELECT CASE grouping(genre_code, artist_code)
           WHEN 0 THEN 'genre_artist' WHEN 1 THEN 'genre' WHEN 2 THEN 'artist' ELSE 'total'
       END AS grain,
       genre_code, artist_code, count(DISTINCT song_code) AS songs,
       count(DISTINCT word_code) AS distinct_words, CAST(sum(word_count) AS BIGINT) AS total_count
FROM genre_facts
GROUP BY CUBE (genre_code, artist_code)
HAVING count(*) > 0
