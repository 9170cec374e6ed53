SELECT word_code,
       CAST(row_number() OVER (ORDER BY sum(word_count) DESC, word_code) AS INTEGER) AS word_rank,
       word_name, CAST(sum(word_count) AS BIGINT) AS total_count, count(*) AS songs
FROM resolved_facts JOIN word_names USING (word_code)
GROUP BY word_code, word_name
QUALIFY word_rank <= 100
