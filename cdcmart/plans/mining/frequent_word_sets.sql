WITH RECURSIVE total AS (SELECT count(DISTINCT song_code) FROM positive_facts),
common AS (
    SELECT song_code, word_code FROM positive_facts
    QUALIFY 10 * count(*) OVER (PARTITION BY word_code) >= (FROM total)
),
contained AS (
    SELECT song_code, [word_code] AS words FROM common
    UNION ALL
    SELECT song_code, list_append(words, word_code)
    FROM contained JOIN common USING (song_code)
    WHERE word_code > words[-1] AND len(words) < 4
    QUALIFY 10 * count(*) OVER (PARTITION BY words, word_code) >= (FROM total)
)
SELECT words, CAST(len(words) AS INTEGER) AS set_size, count(*) AS songs,
       count(*) / (FROM total) AS support
FROM contained
WHERE len(words) > 1
GROUP BY words
