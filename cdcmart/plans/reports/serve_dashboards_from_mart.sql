WITH shown AS (
    FROM ({{refresh_fact_table}}) JOIN word_names USING (word_code) WHERE genre_code <> 'ND'
)
SELECT 'avg_word' AS panel, genre_code, word, CAST(NULL AS VARCHAR) AS word_name,
       CAST(NULL AS INTEGER) AS word_rank,
       CAST(sum(if(lower(shown.word_name) = word, word_count, 0)) AS BIGINT) AS occurrences,
       count(DISTINCT song_code) FILTER (lower(shown.word_name) = word) AS songs_with_word,
       count(DISTINCT song_code) AS genre_songs,
       occurrences / nullif(songs_with_word, 0) AS avg_per_song_with_word,
       occurrences / genre_songs AS avg_per_genre_song
FROM shown, unnest(['friend', 'enemy']) t(word)
GROUP BY genre_code, word
UNION ALL
SELECT 'top_words', NULL, word_code, word_name,
       CAST(row_number() OVER (ORDER BY sum(word_count) DESC, word_code) AS INTEGER) AS word_rank,
       CAST(sum(word_count) AS BIGINT), count(*), NULL, NULL, NULL
FROM shown
GROUP BY word_code, word_name
QUALIFY word_rank <= 100
