SELECT word, count(*) AS tracks, CAST(sum(word_count) AS BIGINT) AS total_count
FROM (SELECT track_id, word, first(word_count ORDER BY dt DESC, word_count DESC) AS word_count
      FROM lyrics_versions GROUP BY ALL)
GROUP BY word
