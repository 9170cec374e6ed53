-- Ids are left out: any lasting, unique numbers will do.
SELECT word_code, word_name FROM word_names
