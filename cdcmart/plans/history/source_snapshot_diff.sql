WITH steps AS (
    SELECT load_ts, lag(load_ts) OVER (ORDER BY load_ts) AS previous_ts
    FROM (SELECT DISTINCT load_ts FROM src_lyrics)
    QUALIFY previous_ts IS NOT NULL
),
later AS (SELECT load_ts, track_id, word, word_count FROM steps JOIN valid_lyrics USING (load_ts)),
earlier AS (
    SELECT s.load_ts, track_id, word, word_count
    FROM steps s JOIN valid_lyrics v ON v.load_ts = s.previous_ts
)
SELECT *, 'removed' AS change_type FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT n.*, if(dt < load_ts, 'returned', 'added')
FROM (FROM later EXCEPT FROM earlier) n JOIN lyrics_versions USING (track_id, word, word_count)
