SELECT song_code, word_code,
       CAST(row_number() OVER (PARTITION BY song_code ORDER BY score DESC, word_code) AS INTEGER)
           AS word_rank,
       score
FROM (
    SELECT *, word_count * ln((SELECT count(DISTINCT song_code) FROM positive_facts)
                              / count(*) OVER (PARTITION BY word_code)) AS score
    FROM positive_facts
)
QUALIFY word_rank <= 5
