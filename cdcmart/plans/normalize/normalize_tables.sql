WITH merged_keys AS (
    SELECT 'words' AS table_name, [code] AS merge_key, dt FROM word_states
    UNION ALL SELECT 'artists', [code], dt FROM artist_states
    UNION ALL SELECT 'genres', [code], dt FROM genre_states
    UNION ALL SELECT 'songs', [song_code], dt FROM song_states
    UNION ALL SELECT 'songs', ['ND'], NULL
    UNION ALL SELECT 'lyrics', [song_code, word_code], dt FROM timely_counts
),
merges AS (
    SELECT table_name, dt,
           1 = row_number() OVER (PARTITION BY table_name, merge_key ORDER BY dt NULLS FIRST) is_new
    FROM merged_keys
)
SELECT load_ts, table_name,
       count(*) FILTER (is_new AND dt = load_ts) AS rows_inserted,
       count(*) FILTER (NOT is_new AND dt = load_ts) AS rows_matched,
       count(*) FILTER (is_new AND (dt IS NULL OR dt <= load_ts)) AS table_rows
FROM all_loads CROSS JOIN unnest(['words', 'artists', 'genres', 'songs', 'lyrics']) t(table_name)
LEFT JOIN merges USING (table_name)
GROUP BY load_ts, table_name
