"""Brute-force DuckDB reference queries over `documents` for some of the jobs."""

_WORDS = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"

BASE_QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS.format(text="body")} AS words,
           [line FOR line IN string_split(body, chr(10))
            IF {_WORDS.format(text="line")} <> []] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS content
    FROM texts
),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(5) t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS body,
           {_WORDS.format(text="body")} AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ')
                   FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM sets WHERE words <> []
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

TEXTS_WITHOUT_REPEATED_RUNS = rf"""
WITH lines AS (
    SELECT *, len({_WORDS.format(text="line")}) AS words,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content,
           count_if(words > 0) OVER (PARTITION BY doc_id ORDER BY line_no) AS place
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
),
later_runs AS (
    SELECT a.doc_id, a.place AS start, size, list(b.content ORDER BY b.place) AS run
    FROM lines a, range(1, 4) t(size), lines b
    WHERE a.words > 0 AND b.words > 0 AND a.doc_id = b.doc_id
      AND b.place >= a.place AND b.place < a.place + size
    GROUP BY a.doc_id, a.place, size
    HAVING count(*) = size AND (size = 3 OR sum(b.words) >= 50)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY a.doc_id, a.place) > 1
),
removed AS (
    SELECT DISTINCT doc_id, start + unnest(range(size)) AS place, true AS gone FROM later_runs
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL),
                left(any_value(documents.text), 0)) AS text,
       count(gone) AS n_removed_lines
FROM documents LEFT JOIN (lines LEFT JOIN removed USING (doc_id, place)) USING (doc_id)
GROUP BY doc_id
"""
