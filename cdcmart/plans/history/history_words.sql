SELECT stemmed AS word_code, unstemmed AS word_name, dt AS insert_dt, 'System' AS insert_by
FROM word_versions
