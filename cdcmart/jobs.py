"""Registry of all jobs. Each takes `(spark, data_dir)` and returns a DataFrame."""

from cdcmart.plans.history.jobs import (
    append_history_tables,
    history_genres,
    history_lyrics,
    history_rejected_rows,
    history_songs,
    history_words,
)
from cdcmart.plans.history.timelines import (
    facts_as_of_time,
    genre_version_intervals,
    history_lyrics_with_reverts,
    lyrics_version_intervals,
    song_version_intervals,
    source_snapshot_diff,
)
from cdcmart.plans.ingest.export import export_csv_roundtrip
from cdcmart.plans.ingest.landing import (
    land_sources,
    landing_file_outcomes,
    unpack_archives,
)
from cdcmart.plans.ingest.listing import list_landed_files
from cdcmart.plans.ingest.loading import (
    load_rejected_lines,
    load_source_tables,
    validate_landed_loads,
)
from cdcmart.plans.mart.jobs import (
    refresh_fact_table,
    refresh_with_late_keys,
    upsert_dimensions,
)
from cdcmart.plans.mart.rebuild import (
    export_resolved_word_counts,
    rebuild_fact_table,
    reconcile_fact_table,
)
from cdcmart.plans.mart.replay import (
    fact_refresh_counts,
    genre_totals_by_load,
    lyrics_view_change_feed,
)
from cdcmart.plans.mart.upkeep import check_mart_constraints, repair_fact_table
from cdcmart.plans.mining.associations import (
    frequent_word_sets,
    related_words,
    word_pair_counts,
)
from cdcmart.plans.mining.genres import predict_missing_genres
from cdcmart.plans.mining.groups import (
    artist_alias_groups,
    recording_groups,
    spread_genres_by_match,
)
from cdcmart.plans.mining.similarity import (
    approx_cover_songs,
    approx_similar_artists,
    genre_similarity,
)
from cdcmart.plans.mining.themes import lyric_topics, song_clusters
from cdcmart.plans.monitoring.procedure_log import (
    log_call_summary,
    log_daily_row_counts,
)
from cdcmart.plans.normalize.feeds import member_change_feed, song_change_feed
from cdcmart.plans.normalize.jobs import (
    normalize_artists,
    normalize_genres,
    normalize_lyrics,
    normalize_songs,
    normalize_tables,
    normalize_words,
)
from cdcmart.plans.normalize.late_arrivals import (
    backfill_late_genres,
    dropped_lyrics,
    resolve_song_candidates,
)
from cdcmart.plans.normalize.song_ids import assign_song_ids
from cdcmart.plans.quality.profiles import (
    approx_frequent_words,
    approx_source_cardinalities,
    approx_tracks_per_word,
)
from cdcmart.plans.quality.source_checks import (
    check_column_constraints,
    check_foreign_keys,
    check_primary_keys,
)
from cdcmart.plans.refresh.chain import (
    refresh_all_tables,
    refresh_event_log,
    refresh_from_downloads,
    refresh_stage_gates,
)
from cdcmart.plans.refresh.drill import refresh_restart_after_failure
from cdcmart.plans.refresh.reload import force_reload_deliveries
from cdcmart.plans.reports.dashboard import (
    dashboard_avg_word_by_genre,
    dashboard_top_words,
)
from cdcmart.plans.reports.rankings import (
    distinctive_words_by_genre,
    song_keywords,
    top_songs_per_word,
    top_words_per_artist,
    top_words_per_genre,
)
from cdcmart.plans.reports.serving import serve_dashboards_from_mart
from cdcmart.plans.reports.totals import (
    approx_song_length_quantiles,
    word_count_cube,
    word_counts_by_artist,
    word_counts_by_genre,
    word_counts_by_song,
)
from cdcmart.streaming.history import stream_lyrics_history
from cdcmart.streaming.mart import stream_refresh_mart
from cdcmart.streaming.songs import stream_lyrics_awaiting_songs, stream_song_upserts
from cdcmart.streaming.totals import (
    stream_landed_lines,
    stream_log_failures_hourly,
    stream_word_totals,
)

__all__ = [name for name in dir() if not name.startswith("_")]
