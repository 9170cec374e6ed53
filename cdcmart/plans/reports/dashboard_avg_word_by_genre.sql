SELECT genre_code, search_word,
       CAST(sum(if(lower(word_name) = search_word, word_count, 0)) AS BIGINT) AS occurrences,
       count(DISTINCT song_code) FILTER (lower(word_name) = search_word) AS songs_with_word,
       count(DISTINCT song_code) AS genre_songs,
       occurrences / nullif(songs_with_word, 0) AS avg_per_song_with_word,
       occurrences / genre_songs AS avg_per_genre_song
FROM resolved_facts JOIN word_names USING (word_code), unnest(['friend', 'enemy']) t(search_word)
GROUP BY genre_code, search_word
