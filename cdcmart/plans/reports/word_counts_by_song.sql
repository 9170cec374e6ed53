SELECT song_code, count(*) AS distinct_words, CAST(sum(word_count) AS BIGINT) AS total_count,
       first(word_code ORDER BY word_count DESC, word_code) AS top_word,
       max(word_count) AS top_count,
       if(total_count > 0, top_count / total_count, NULL) AS top_share
FROM facts
GROUP BY song_code
