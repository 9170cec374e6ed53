SELECT track_id, genre, dt AS insert_dt, 'System' AS insert_by FROM genre_versions
