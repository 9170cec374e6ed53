-- Ids are left out: any lasting, unique numbers will do.
SELECT artist_code, artist_name FROM artist_names
