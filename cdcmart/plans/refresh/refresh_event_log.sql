WITH loaded AS ({{load_source_tables}}),
src_lyrics(track_id, word, word_count, load_ts) AS (
    SELECT field_1, field_2, field_3, load_ts FROM loaded WHERE source_name = 'lyrics'
),
src_genres(track_id, genre, load_ts) AS (
    SELECT field_1, field_2, load_ts FROM loaded WHERE source_name = 'genres'
),
src_words(stemmed, unstemmed, load_ts) AS (
    SELECT field_1, field_2, load_ts FROM loaded WHERE source_name = 'words'
),
src_songs(
    msd_track_id, msd_artist_name, msd_title, mxm_track_id, mxm_artist_name, mxm_title, load_ts
) AS (
    SELECT COLUMNS('^field_'), load_ts FROM loaded WHERE source_name = 'songs'
),
gates AS (
    SELECT DISTINCT load_ts, unnest(['load', 'history']) AS stage
    FROM landed_lines ANTI JOIN aborted_loads USING (load_ts)
    UNION SELECT load_ts, stage FROM ({{refresh_stage_gates}}) WHERE ran
),
fact_counts AS ({{fact_refresh_counts}}),
figures(load_ts, wording, n) AS (
    SELECT load_ts, 'Rows affected for stg_' || table_name || ': ', rows_inserted
    FROM ({{append_history_tables}})
    UNION ALL
    SELECT load_ts, 'Rows affected for t_' || table_name || ': ', rows_inserted + rows_matched
    FROM ({{normalize_tables}})
    UNION ALL
    SELECT load_ts, 'Rows affected for dim_songs: ', count(DISTINCT song_code)
    FROM ({{song_change_feed}}) GROUP BY ALL
    UNION ALL
    SELECT load_ts, 'Rows affected for dim_' || dimension || 's: ', count(DISTINCT code)
    FROM ({{member_change_feed}}) GROUP BY ALL
    UNION ALL
    SELECT load_ts, 'Changed rows calculated: ',
           count(DISTINCT (song_code, word_code, artist_code, genre_code))
    FROM ({{lyrics_view_change_feed}}) GROUP BY ALL
    UNION ALL SELECT load_ts, 'Rows deleted for fct_word_counts: ', rows_deleted FROM fact_counts
    UNION ALL SELECT load_ts, 'Rows inserted for fct_word_counts: ', rows_inserted FROM fact_counts
),
counted(stage, wordings) AS (
    VALUES ('load', []),
           ('history', ['Rows affected for stg_' || t || ': '
                        FOR t IN ['songs', 'lyrics', 'words', 'genres']]),
           ('normalize', ['Rows affected for t_' || t || ': '
                          FOR t IN ['words', 'artists', 'genres', 'songs', 'lyrics']]),
           ('dimensions', ['Rows affected for dim_' || t || ': '
                           FOR t IN ['songs', 'genres', 'artists', 'words']]),
           ('fact', ['Changed rows calculated: ', 'Rows deleted for fct_word_counts: ',
                     'Rows inserted for fct_word_counts: '])
),
scripts AS (
    SELECT stage, generate_subscripts(script, 1) AS line_no, unnest(script) AS wording
    FROM (SELECT stage, ['Started'] || wordings || ['Procedure completed successfully'] AS script
          FROM counted)
)
-- The error text is left out: its codes and wording are open.
SELECT load_ts, stage, CAST(line_no AS INTEGER) AS line_no, 'INFO' AS severity,
       if(wording LIKE '%: ', wording || coalesce(n, 0), wording) AS message
FROM gates JOIN scripts USING (stage) LEFT JOIN figures USING (load_ts, wording)
UNION ALL SELECT load_ts, 'load', 1, 'INFO', 'Started' FROM aborted_loads
UNION ALL SELECT load_ts, 'load', 2, 'ERROR', NULL FROM aborted_loads
