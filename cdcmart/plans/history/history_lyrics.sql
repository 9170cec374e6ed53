SELECT track_id, word, word_count, dt AS insert_dt, 'System' AS insert_by FROM lyrics_versions
