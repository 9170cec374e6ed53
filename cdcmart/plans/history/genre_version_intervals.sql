SELECT v.track_id, v.genre, v.dt AS valid_from, min(later.dt) AS valid_to,
       min(later.dt) IS NULL AS is_current
FROM genre_versions v
LEFT JOIN genre_versions later ON later.track_id = v.track_id AND later.dt > v.dt
GROUP BY ALL
