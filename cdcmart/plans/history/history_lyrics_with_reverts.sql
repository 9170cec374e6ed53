SELECT track_id, word, load_ts AS insert_dt, unnest(counts) AS word_count
FROM (
    SELECT track_id, word, load_ts, list_sort(list(DISTINCT word_count)) AS counts
    FROM valid_lyrics
    GROUP BY track_id, word, load_ts
    QUALIFY counts IS DISTINCT FROM lag(counts) OVER (PARTITION BY track_id, word ORDER BY load_ts)
)
