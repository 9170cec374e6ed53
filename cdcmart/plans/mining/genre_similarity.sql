WITH vectors AS (
    SELECT genre_code, word_code, CAST(sum(word_count) AS DOUBLE) AS weight
    FROM resolved_facts WHERE word_count > 0 GROUP BY ALL
),
norms AS (SELECT genre_code, sqrt(sum(weight * weight)) AS norm FROM vectors GROUP BY ALL),
products AS (
    SELECT a.genre_code AS genre_a, b.genre_code AS genre_b, count(*) AS shared,
           sum(a.weight * b.weight) AS product
    FROM vectors a JOIN vectors b USING (word_code) GROUP BY ALL
)
SELECT a.genre_code AS genre_a, b.genre_code AS genre_b, coalesce(shared, 0) AS shared_words,
       coalesce(product, 0) / (a.norm * b.norm) AS cosine
FROM norms a JOIN norms b ON a.genre_code < b.genre_code
LEFT JOIN products p ON p.genre_a = a.genre_code AND p.genre_b = b.genre_code
