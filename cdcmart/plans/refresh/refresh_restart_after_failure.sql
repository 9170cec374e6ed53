WITH stored AS (
    SELECT 'stg_lyrics' AS table_name, dt FROM lyrics_versions
    UNION ALL SELECT 't_songs', song_dt FROM song_starts WHERE track_id <> 'ND'
    UNION ALL SELECT 'fct_word_counts', min(dt) FROM timely_counts GROUP BY song_code, word_code
)
SELECT moment, table_name,
       count(dt) FILTER (moment = 'after_restart' OR table_name = 'stg_lyrics'
                         OR dt < (SELECT max(load_ts) FROM all_loads))
           + if(table_name = 't_songs', 1, 0) AS row_count
FROM unnest(['after_failure', 'after_restart']) m(moment)
CROSS JOIN unnest(['stg_lyrics', 't_songs', 'fct_word_counts']) t(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY moment, table_name
