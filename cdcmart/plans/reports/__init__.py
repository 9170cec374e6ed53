"""Dashboard queries and word-count reports.

Each report takes a facts DataFrame with one row per `song_code` and `word_code`. The jobs compute
the facts from the source loads; use `mart.views.with_dimensions` to get them from a stored mart.
"""
