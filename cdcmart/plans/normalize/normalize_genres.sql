-- Ids are left out: any lasting, unique numbers will do.
SELECT genre_code, genre_name FROM genre_names
