SELECT song_code, word_code, word_count FROM merged_counts
