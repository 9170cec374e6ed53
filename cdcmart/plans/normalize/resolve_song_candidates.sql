SELECT *, count(*) OVER (PARTITION BY load_ts, song_code) AS candidates
FROM (
    SELECT DISTINCT s.dt AS load_ts, msd_track_id AS song_code, artist_code,
           coalesce(genre_code, 'ND') AS genre_code, msd_title AS song_title
    FROM song_versions s LEFT JOIN genre_versions g ON track_id = msd_track_id AND g.dt <= s.dt
)
