WITH valid AS (
    SELECT 'lyrics' AS table_name, load_ts FROM valid_lyrics
    UNION ALL SELECT 'songs', load_ts FROM valid_songs
    UNION ALL SELECT 'words', load_ts FROM valid_words
    UNION ALL SELECT 'genres', load_ts FROM valid_genres
)
SELECT l.load_ts, name AS table_name,
       (SELECT count(*) FROM delivered_rows WHERE table_name = name AND load_ts = l.load_ts)
           AS rows_read,
       (SELECT count(*) FROM delivered_rows WHERE table_name = name AND load_ts = l.load_ts)
           - (SELECT count(*) FROM valid WHERE table_name = name AND load_ts = l.load_ts)
           AS rows_rejected,
       (SELECT count(*) FROM all_versions WHERE table_name = name AND dt = l.load_ts)
           AS rows_inserted,
       (SELECT count(*) FROM all_versions WHERE table_name = name AND dt <= l.load_ts)
           AS history_rows
FROM all_loads l, unnest(['songs', 'lyrics', 'words', 'genres']) t(name)
