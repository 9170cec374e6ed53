-- Ids are left out: any lasting, unique numbers will do.
SELECT 'song' AS dimension, song_code AS code, song_title AS name FROM merged_songs
UNION ALL SELECT 'song', 'ND', 'ND' WHERE 'ND' NOT IN (SELECT song_code FROM merged_songs)
UNION ALL SELECT 'word', * FROM word_names
UNION ALL SELECT 'artist', * FROM artist_names
UNION ALL SELECT 'genre', * FROM genre_names
