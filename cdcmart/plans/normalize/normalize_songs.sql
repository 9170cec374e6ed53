-- Ids are left out: any lasting, unique numbers will do.
SELECT song_code, artist_code, genre_code, song_title FROM merged_songs
UNION ALL
SELECT 'ND', 'ND', 'ND', 'ND' WHERE 'ND' NOT IN (SELECT song_code FROM merged_songs)
