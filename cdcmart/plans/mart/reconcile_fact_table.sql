SELECT song_code, s.genre_code AS incremental_genre_code, f.genre_code AS rebuilt_genre_code,
       count(*) AS rebuilt_rows, count(*) - count(m.word_count) AS missing_rows,
       CAST(sum(if(m.word_count IS NULL, f.word_count, 0)) AS BIGINT) AS missing_count
FROM genre_facts f
JOIN merged_songs s USING (song_code)
LEFT JOIN merged_counts m USING (song_code, word_code)
GROUP BY ALL
HAVING missing_rows > 0 OR incremental_genre_code <> rebuilt_genre_code
