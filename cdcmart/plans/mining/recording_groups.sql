WITH RECURSIVE links AS (
    SELECT DISTINCT msd_track_id AS song_code, mxm_track_id AS entry FROM src_songs
    WHERE msd_track_id IS NOT NULL AND mxm_track_id IS NOT NULL
),
labels(song_code, group_code) USING KEY (song_code) AS (
    SELECT DISTINCT song_code, song_code FROM links
    UNION ALL
    SELECT song_code, min(offer)
    FROM (SELECT entry, min(group_code) AS offer FROM labels NATURAL JOIN links GROUP BY entry)
    JOIN links USING (entry)
    JOIN recurring.labels known USING (song_code)
    WHERE offer < known.group_code
    GROUP BY song_code
)
SELECT song_code, group_code, group_tracks, group_lyrics_ids
FROM labels JOIN (
    SELECT group_code, count(DISTINCT song_code) AS group_tracks,
           count(DISTINCT entry) AS group_lyrics_ids
    FROM labels NATURAL JOIN links
    GROUP BY group_code
) USING (group_code)
