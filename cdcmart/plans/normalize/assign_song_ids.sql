SELECT track_id AS song_code, row_number() OVER (ORDER BY song_dt, track_id) AS song_id,
       song_dt AS first_load_ts
FROM song_starts
WHERE track_id <> 'ND'
UNION ALL SELECT 'ND', -1, NULL
