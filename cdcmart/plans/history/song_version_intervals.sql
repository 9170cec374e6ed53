SELECT v.* EXCLUDE (artist_code, dt),
       CAST(count(DISTINCT other.dt) FILTER (other.dt <= v.dt) AS INTEGER) AS version_no,
       v.dt AS valid_from, min(other.dt) FILTER (other.dt > v.dt) AS valid_to,
       bool_and(other.dt <= v.dt) AS is_current
FROM song_versions v JOIN song_versions other USING (msd_track_id, mxm_track_id)
GROUP BY ALL
