-- The second attempt is stated as the same deliveries again, a thousand years later.
WITH attempts AS (
    SELECT DISTINCT attempt, load_ts AS delivery_ts,
           load_ts + (attempt - 1) * INTERVAL 365000 DAY AS load_ts
    FROM landed_lines, unnest([1, 2]) t(attempt)
),
attempted AS (
    SELECT a.load_ts, source_name, line_no, fields, reason
    FROM parsed_lines p JOIN attempts a ON p.load_ts = delivery_ts
    QUALIFY attempt = 2 OR file_name < max(file_name) OVER (PARTITION BY a.load_ts, source_name)
),
failed AS (SELECT load_ts FROM attempted WHERE reason IS NOT NULL AND source_name <> 'songs'),
loaded AS (FROM attempted ANTI JOIN failed USING (load_ts) WHERE line_no > 1 AND reason IS NULL),
src_lyrics(track_id, word, word_count, load_ts) AS (
    SELECT fields[1], fields[2], fields[3], load_ts FROM loaded WHERE source_name = 'lyrics'
),
src_genres(track_id, genre, load_ts) AS (
    SELECT fields[1], fields[2], load_ts FROM loaded WHERE source_name = 'genres'
),
src_words(stemmed, unstemmed, load_ts) AS (
    SELECT fields[1], fields[2], load_ts FROM loaded WHERE source_name = 'words'
),
src_songs(
    msd_track_id, msd_artist_name, msd_title, mxm_track_id, mxm_artist_name, mxm_title, load_ts
) AS (
    SELECT fields[1], fields[2], fields[3], fields[4], fields[5], fields[6], load_ts
    FROM loaded WHERE source_name = 'songs'
),
appended AS ({{append_history_tables}}),
fact_counts AS ({{fact_refresh_counts}}),
outcomes AS (
    SELECT *, max(if(aborted, NULL, load_ts)) OVER (ORDER BY load_ts) AS kept_ts
    FROM (SELECT *, load_ts IN (FROM failed) AS aborted FROM attempts)
)
SELECT attempt, delivery_ts AS load_ts, name AS table_name, aborted,
       (SELECT count(*) FROM loaded l WHERE source_name = name AND l.load_ts = kept_ts)
           AS source_rows,
       (SELECT coalesce(max(a.rows_inserted), 0) FROM appended a
        WHERE a.table_name = name AND a.load_ts = o.load_ts) AS rows_inserted,
       (SELECT coalesce(max(a.history_rows), 0) FROM appended a
        WHERE a.table_name = name AND a.load_ts <= o.load_ts) AS history_rows,
       (SELECT coalesce(max(f.fact_rows), 0) FROM fact_counts f WHERE f.load_ts <= o.load_ts)
           AS fact_rows
FROM outcomes o, unnest(['songs', 'lyrics', 'words', 'genres']) t(name)
