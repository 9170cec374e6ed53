SELECT * EXCLUDE (artist_code, dt), dt AS insert_dt, 'System' AS insert_by FROM song_versions
