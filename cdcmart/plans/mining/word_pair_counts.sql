WITH usage AS (SELECT *, count(*) OVER (PARTITION BY word_code) AS songs FROM positive_facts)
SELECT a.word_code AS word_a, b.word_code AS word_b, count(*) AS songs_both,
       a.songs AS songs_a, b.songs AS songs_b,
       count(*) * (SELECT count(DISTINCT song_code) FROM usage) / (a.songs * b.songs) AS lift
FROM usage a JOIN usage b ON a.song_code = b.song_code AND a.word_code < b.word_code
GROUP BY a.word_code, b.word_code, a.songs, b.songs
HAVING count(*) >= 10
