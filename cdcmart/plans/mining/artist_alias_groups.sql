WITH RECURSIVE pairs AS (
    SELECT DISTINCT upper(replace(msd_artist_name, 'ß', 'SS')) AS name,
                    upper(replace(mxm_artist_name, 'ß', 'SS')) AS other
    FROM src_songs
    WHERE msd_artist_name IS NOT NULL AND mxm_artist_name IS NOT NULL
),
links AS (SELECT name, other FROM pairs UNION SELECT other, name FROM pairs),
reach AS (
    SELECT name AS alias, name FROM links
    UNION
    SELECT alias, other FROM reach JOIN links USING (name)
)
SELECT alias, min(name) AS group_code, count(*) AS group_size,
       alias IN (SELECT name FROM pairs) AS is_artist
FROM reach
GROUP BY alias
