WITH used AS (SELECT * FROM resolved_facts WHERE word_count > 0)
SELECT genre_code, word_code, genre_songs, all_songs,
       (genre_songs * overall_size) / (all_songs * genre_size) AS lift
FROM (SELECT genre_code, word_code, count(*) AS genre_songs FROM used GROUP BY ALL)
JOIN (SELECT word_code, count(*) AS all_songs FROM used GROUP BY ALL) USING (word_code)
JOIN (SELECT genre_code, count(DISTINCT song_code) AS genre_size FROM used GROUP BY ALL)
    USING (genre_code)
CROSS JOIN (SELECT count(DISTINCT song_code) AS overall_size FROM used)
WHERE genre_songs >= 5 AND genre_songs * overall_size > all_songs * genre_size
