WITH RECURSIVE links AS (
    SELECT DISTINCT msd_track_id AS song_code, mxm_track_id AS entry FROM song_versions
),
reached(song_code, genre_code, hops) USING KEY (song_code) AS (
    SELECT song_code, genre_code, 0 FROM newest_genres SEMI JOIN links USING (song_code)
    WHERE genre_code <> 'ND'
    UNION ALL
    SELECT b.song_code, min(genre_code), min(hops) + 1
    FROM reached JOIN links a USING (song_code) JOIN links b ON a.entry = b.entry
    WHERE b.song_code NOT IN (SELECT song_code FROM recurring.reached)
    GROUP BY b.song_code
)
SELECT DISTINCT song_code, coalesce(genre_code, 'ND') AS genre_code, hops
FROM links LEFT JOIN reached USING (song_code)
