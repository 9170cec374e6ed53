WITH loaded AS ({{load_source_tables}}),
src_lyrics(track_id, word, word_count, load_ts) AS (
    SELECT field_1, field_2, field_3, load_ts FROM loaded WHERE source_name = 'lyrics'
),
src_genres(track_id, genre, load_ts) AS (
    SELECT field_1, field_2, load_ts FROM loaded WHERE source_name = 'genres'
),
src_words(stemmed, unstemmed, load_ts) AS (
    SELECT field_1, field_2, load_ts FROM loaded WHERE source_name = 'words'
),
src_songs(
    msd_track_id, msd_artist_name, msd_title, mxm_track_id, mxm_artist_name, mxm_title, load_ts
) AS (
    SELECT COLUMNS('^field_'), load_ts FROM loaded WHERE source_name = 'songs'
),
members AS ({{upsert_dimensions}})
SELECT song_code, word_code, artist_code, genre_code, s.name AS song_title, w.name AS word_name,
       a.name AS artist_name, g.name AS genre_name, word_count
FROM ({{refresh_fact_table}})
JOIN members s ON s.dimension = 'song' AND s.code = song_code
JOIN members w ON w.dimension = 'word' AND w.code = word_code
JOIN members a ON a.dimension = 'artist' AND a.code = artist_code
JOIN members g ON g.dimension = 'genre' AND g.code = genre_code
WHERE genre_code <> 'ND'
