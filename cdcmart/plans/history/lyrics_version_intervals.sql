SELECT v.track_id, v.word, v.word_count, v.dt AS valid_from, min(later.dt) AS valid_to,
       min(later.dt) IS NULL AS is_current
FROM lyrics_versions v
LEFT JOIN lyrics_versions later
  ON later.track_id = v.track_id AND later.word = v.word AND later.dt > v.dt
GROUP BY ALL
