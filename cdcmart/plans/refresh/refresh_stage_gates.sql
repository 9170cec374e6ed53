WITH waiting AS (
    SELECT 'history' AS stage, load_ts FROM delivered_rows
    UNION ALL SELECT 'normalize', dt FROM all_versions
    UNION ALL SELECT 'dimensions', load_ts FROM song_feed
    UNION ALL SELECT 'dimensions', load_ts FROM member_feed
    UNION ALL SELECT 'fact', load_ts FROM view_feed
)
SELECT l.load_ts, t.stage, count(w.stage) AS pending_rows, count(w.stage) > 0 AS ran
FROM all_loads l CROSS JOIN unnest(['history', 'normalize', 'dimensions', 'fact']) t(stage)
LEFT JOIN waiting w ON w.load_ts = l.load_ts AND w.stage = t.stage
GROUP BY ALL
