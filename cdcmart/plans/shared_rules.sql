-- Rules that several statements share. Blank lines separate them, and each may use earlier ones.
-- DuckDB upper-cases letter by letter, so the sharp s is expanded by hand.

valid_lyrics AS (
    SELECT track_id, word, CAST(word_count AS BIGINT) AS word_count, load_ts
    FROM src_lyrics
    WHERE COLUMNS(*) IS NOT NULL AND regexp_full_match(word_count, '[+-]?[0-9]{1,18}')
)

valid_songs AS (SELECT * FROM src_songs WHERE COLUMNS(*) IS NOT NULL)

valid_words AS (SELECT * FROM src_words WHERE COLUMNS(*) IS NOT NULL)

valid_genres AS (SELECT * FROM src_genres WHERE COLUMNS(*) IS NOT NULL)

delivered_rows AS (
    SELECT 'lyrics' AS table_name, load_ts FROM src_lyrics
    UNION ALL SELECT 'songs', load_ts FROM src_songs
    UNION ALL SELECT 'words', load_ts FROM src_words
    UNION ALL SELECT 'genres', load_ts FROM src_genres
)

all_loads AS (SELECT DISTINCT load_ts FROM delivered_rows)

lyrics_versions AS (
    SELECT track_id, word, word_count, min(load_ts) AS dt FROM valid_lyrics GROUP BY ALL
)

song_versions AS (
    SELECT * EXCLUDE (load_ts), upper(replace(msd_artist_name, 'ß', 'SS')) AS artist_code,
           min(load_ts) AS dt
    FROM valid_songs GROUP BY ALL
)

word_versions AS (SELECT stemmed, unstemmed, min(load_ts) AS dt FROM valid_words GROUP BY ALL)

genre_versions AS (
    SELECT track_id, genre, upper(replace(genre, 'ß', 'SS')) AS genre_code, min(load_ts) AS dt
    FROM valid_genres GROUP BY ALL
)

all_versions AS (
    SELECT 'lyrics' AS table_name, dt FROM lyrics_versions
    UNION ALL SELECT 'songs', dt FROM song_versions
    UNION ALL SELECT 'words', dt FROM word_versions
    UNION ALL SELECT 'genres', dt FROM genre_versions
)

song_starts AS (SELECT msd_track_id AS track_id, min(dt) AS song_dt FROM song_versions GROUP BY 1)

word_starts AS (SELECT stemmed AS word, min(dt) AS word_dt FROM word_versions GROUP BY 1)

-- A member's name after each load that has a version of it. The unknown one has no date.
word_states AS (
    SELECT stemmed AS code, dt, min(unstemmed) AS name FROM word_versions GROUP BY ALL
    UNION ALL SELECT 'ND', NULL, 'ND'
)

artist_states AS (
    SELECT artist_code AS code, dt, min(msd_artist_name) AS name FROM song_versions GROUP BY ALL
    UNION ALL SELECT 'ND', NULL, 'ND'
)

genre_states AS (
    SELECT genre_code AS code, dt, min(genre) AS name FROM genre_versions GROUP BY ALL
    UNION ALL SELECT 'ND', NULL, 'ND'
)

word_names AS (
    SELECT code AS word_code, first(name ORDER BY dt DESC) AS word_name FROM word_states GROUP BY 1
)

artist_names AS (
    SELECT code AS artist_code, first(name ORDER BY dt DESC) AS artist_name
    FROM artist_states GROUP BY 1
)

genre_names AS (
    SELECT code AS genre_code, first(name ORDER BY dt DESC) AS genre_name
    FROM genre_states GROUP BY 1
)

image_kinds AS (SELECT unnest(['insert', 'update_pre', 'update_post']) AS change_type)

member_feed AS (
    SELECT dt AS load_ts, dimension, code, change_type,
           if(change_type = 'update_pre', old_name, name) AS name
    FROM (
        SELECT *, lag(name) OVER (PARTITION BY dimension, code ORDER BY dt NULLS FIRST) AS old_name
        FROM (SELECT 'word' AS dimension, * FROM word_states
              UNION ALL SELECT 'artist', * FROM artist_states
              UNION ALL SELECT 'genre', * FROM genre_states)
    ) s JOIN image_kinds ON (old_name IS NULL) = (change_type = 'insert')
    WHERE dt IS NOT NULL AND s.name IS DISTINCT FROM old_name
)

-- A song after each load that has a version of it, with the genre known by then.
song_states AS (
    SELECT s.msd_track_id AS song_code, s.dt, s.artist_code,
           coalesce(g.genre_code, 'ND') AS genre_code, s.msd_title AS song_title
    FROM song_versions s LEFT JOIN genre_versions g ON g.track_id = s.msd_track_id AND g.dt <= s.dt
    QUALIFY 1 = row_number() OVER (
        PARTITION BY s.msd_track_id, s.dt
        ORDER BY s.artist_code, s.msd_title, g.dt DESC, g.genre_code)
)

merged_songs AS (
    SELECT * FROM song_states QUALIFY dt = max(dt) OVER (PARTITION BY song_code)
)

song_feed AS (
    SELECT dt AS load_ts, song_code, change_type, unnest(if(change_type = 'update_pre', old, new))
    FROM (
        SELECT song_code, dt, struct_pack(artist_code, genre_code, song_title) AS new,
               lag(new) OVER (PARTITION BY song_code ORDER BY dt NULLS FIRST) AS old
        FROM (SELECT * FROM song_states UNION ALL SELECT 'ND', NULL, 'ND', 'ND', 'ND')
    ) JOIN image_kinds ON (old IS NULL) = (change_type = 'insert')
    WHERE dt IS NOT NULL AND new IS DISTINCT FROM old
)

-- The counts that found their song and word when they arrived.
timely_counts AS (
    SELECT track_id AS song_code, word AS word_code, dt, max(word_count) AS word_count
    FROM lyrics_versions JOIN song_starts USING (track_id) JOIN word_starts USING (word)
    WHERE dt >= song_dt AND dt >= word_dt
    GROUP BY ALL
)

merged_counts AS (
    SELECT song_code, word_code, arg_max(word_count, dt) AS word_count
    FROM timely_counts GROUP BY ALL
)

-- The whole incrementally refreshed fact after each load.
fact_by_load AS (
    SELECT load_ts, song_code, word_code, struct_pack(artist_code, genre_code, word_count) AS new,
           lag(new) OVER (PARTITION BY song_code, word_code ORDER BY load_ts) AS old
    FROM (SELECT load_ts, song_code, word_code, arg_max(word_count, dt) AS word_count
          FROM timely_counts JOIN all_loads ON dt <= load_ts GROUP BY ALL)
    JOIN (SELECT load_ts, song_code, arg_max(artist_code, dt) AS artist_code,
                 arg_max(genre_code, dt) AS genre_code
          FROM song_states JOIN all_loads ON dt <= load_ts GROUP BY ALL) USING (load_ts, song_code)
)

view_feed AS (
    SELECT load_ts, song_code, word_code, change_type,
           unnest(if(change_type = 'update_pre', old, new))
    FROM fact_by_load JOIN image_kinds ON (old IS NULL) = (change_type = 'insert')
    WHERE new IS DISTINCT FROM old
)

newest_genres AS (
    SELECT track_id AS song_code, genre_code, dt AS genre_dt FROM genre_versions
    QUALIFY 1 = row_number() OVER (PARTITION BY track_id ORDER BY dt DESC, genre_code)
)

-- The facts that all history adds up to, whatever arrived first.
facts AS (
    SELECT song_code, word AS word_code, artist_code, song_title, word_count, c.dt AS count_dt,
           greatest(song_dt, word_dt) AS loadable_dt, first_dt
    FROM (SELECT *, min(dt) OVER (PARTITION BY track_id, word) AS first_dt
          FROM lyrics_versions
          QUALIFY 1 = row_number() OVER (
              PARTITION BY track_id, word ORDER BY dt DESC, word_count DESC)) c
    JOIN word_starts USING (word) JOIN song_starts USING (track_id)
    JOIN (SELECT msd_track_id AS song_code, artist_code, msd_title AS song_title
          FROM song_versions
          QUALIFY 1 = row_number() OVER (
              PARTITION BY msd_track_id ORDER BY dt DESC, artist_code, msd_title)
    ) ON song_code = track_id
)

genre_facts AS (
    SELECT facts.*, coalesce(genre_code, 'ND') AS genre_code
    FROM facts LEFT JOIN newest_genres USING (song_code)
)

resolved_facts AS (SELECT * FROM genre_facts WHERE genre_code <> 'ND')

positive_facts AS (SELECT * FROM facts WHERE word_count > 0)

source_widths AS (
    FROM (VALUES ('lyrics', 3), ('genres', 2), ('words', 2), ('songs', 6)) t(source_name, width)
)

parsed_lines AS (
    SELECT *,
           '( *"(?:[^"\\]|""|\\.)*" *| *[^", ][^,]*| *),' AS field_pattern,
           list_transform(
               [trim(f, ' ') FOR f IN regexp_extract_all(line_text || ',', field_pattern, 1, 's')],
               lambda f: CASE
                   WHEN f LIKE '"%' THEN regexp_replace(f[2:-2], '\\(.)|"(")', '\1\2', 'gs')
                   WHEN f NOT IN ('', '\N') THEN f END) AS fields,
           CASE WHEN line_no = 1 THEN NULL
                WHEN NOT regexp_full_match(line_text || ',', '(?:' || field_pattern || ')+', 's')
                    THEN 'quoting'
                WHEN len(fields) <> width THEN 'field_count'
                WHEN list_max([length(f) FOR f IN fields]) > 255 THEN 'too_long' END AS reason
    FROM landed_lines JOIN source_widths USING (source_name)
)

aborted_loads AS (
    SELECT DISTINCT load_ts FROM parsed_lines WHERE reason IS NOT NULL AND source_name <> 'songs'
)
