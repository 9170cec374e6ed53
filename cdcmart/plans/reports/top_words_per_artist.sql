SELECT artist_code, word_code,
       CAST(row_number() OVER (PARTITION BY artist_code ORDER BY sum(word_count) DESC, word_code)
            AS INTEGER) AS word_rank,
       CAST(sum(word_count) AS BIGINT) AS total_count, count(*) AS songs
FROM facts
GROUP BY artist_code, word_code
QUALIFY word_rank <= 5
