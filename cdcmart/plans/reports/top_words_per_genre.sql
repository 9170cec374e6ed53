SELECT genre_code, word_code,
       CAST(row_number() OVER (genre ORDER BY total_count DESC, word_code) AS INTEGER) AS word_rank,
       total_count,
       if(sum(total_count) OVER genre > 0, total_count / sum(total_count) OVER genre, NULL) AS share
FROM (SELECT genre_code, word_code, CAST(sum(word_count) AS BIGINT) AS total_count
      FROM resolved_facts GROUP BY ALL)
WINDOW genre AS (PARTITION BY genre_code)
QUALIFY word_rank <= 20
