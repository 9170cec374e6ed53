"""End-to-end tests of the refresh pipeline: results, surrogate keys, reruns, restarts and repairs."""

import pytest

from cdcmart import jobs
from cdcmart.operators.merge import change_feed
from cdcmart.plans.history.current import History
from cdcmart.plans.history.stage import REJECTED_ROWS
from cdcmart.plans.ingest.loading import (
    REJECTED_LINES,
    LoadAborted,
    select_delivery_lines,
    load_delivery,
)
from cdcmart.plans.mart.rebuild import rebuild_star
from cdcmart.plans.mart.stages import open_mart, refresh_mart
from cdcmart.plans.mart.views import (
    FACT_COLUMNS_WITH_CODES,
    lyrics_view,
    register_views,
    with_dimensions,
)
from cdcmart.plans.normalize.late_arrivals import repair_genres
from cdcmart.plans.normalize.stage import (
    LATE_KEY_STEPS,
    STANDARD_STEPS,
    fail_on_key_conflicts,
)
from cdcmart.plans.refresh.chain import dashboard_view, resume
from cdcmart.schema import (
    DIMENSIONS,
    FACT,
    HISTORY_TABLES,
    NORMALIZED_TABLES,
    STAR_TABLES,
    T_SONGS,
    WORDS,
)
from cdcmart.sources.tables import LANDED_LINES
from cdcmart.sql_statements import load_job_sql
from cdcmart.storage.constraints import ConstraintViolation, enforce_constraints
from cdcmart.storage.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    to_sorted_rows,
    run_sql,
    select,
)
from tests.samples import load_timestamp, to_epoch_micros, make_song_row, write_tables

MART_TABLES = (*HISTORY_TABLES, *NORMALIZED_TABLES, *STAR_TABLES)


@pytest.fixture(scope="module")
def mart(spark, odd_dir):
    return refresh_mart(spark, odd_dir, None)


def test_refresh_skips_aborted_load_and_is_idempotent(spark, odd_dir, tmp_path):
    warehouse_dir = str(tmp_path)
    expected = to_sorted_rows(jobs.refresh_all_tables(spark, odd_dir, warehouse_dir))
    first_run = Warehouse(spark, warehouse_dir)
    errors = (
        first_run.audit().filter("severity = 'ERROR'").select("procedure_name", "batch")
    )
    assert_rows(errors, [("load", to_epoch_micros(load_timestamp(4)))])
    assert_rows(
        first_run.read(REJECTED_LINES).select("source_name").distinct(), [("songs",)]
    )
    assert_rows(jobs.refresh_all_tables(spark, odd_dir, warehouse_dir), expected)
    assert Warehouse(spark, warehouse_dir).parts_by_table == first_run.parts_by_table


def test_aborted_load_preserves_tables_and_committed_load_resumes_without_input(spark):
    text_by_source = {
        "songs": "T,Ann,One,1,Ann,One",
        "lyrics": "T,w,2",
        "words": "w,we",
        "genres": "T,Pop",
    }
    lines = [
        (source, 2, text, source, load_timestamp(1))
        for source, text in text_by_source.items()
    ]
    lines += [
        ("later", 2, "x,y", "words", load_timestamp(2)),
        ("later", 3, "x", "words", load_timestamp(2)),
    ]
    warehouse = open_mart(spark)
    lines = spark.createDataFrame(lines, LANDED_LINES.ddl)
    load_delivery(
        warehouse,
        select_delivery_lines(lines, to_epoch_micros(load_timestamp(1))),
        to_epoch_micros(load_timestamp(1)),
    )
    with pytest.raises(LoadAborted, match=r"later:3 \(field_count\)"):
        load_delivery(
            warehouse,
            select_delivery_lines(lines, to_epoch_micros(load_timestamp(2))),
            to_epoch_micros(load_timestamp(2)),
        )
    assert_rows(warehouse.read(WORDS.delivered), [("w", "we", load_timestamp(1))])

    restarted = Warehouse(spark, warehouse.folder.url())
    resume(restarted)
    assert_rows(
        dashboard_view(restarted),
        [("T", "w", "ANN", "POP", "One", "we", "Ann", "Pop", 2)],
    )


@pytest.mark.parametrize(
    "name", ["history_songs", "refresh_all_tables", "stream_refresh_mart"]
)
def test_warehouse_rejects_job_with_different_input(spark, mart, odd_dir, name):
    with pytest.raises(
        ValueError, match="is fed by loads of genres, lyrics, songs, words"
    ):
        getattr(jobs, name)(spark, odd_dir, mart.folder.url())


@pytest.mark.parametrize(
    "steps, counts",
    [
        (STANDARD_STEPS, [("B", "ND", 4)]),
        (LATE_KEY_STEPS, [("A", "ND", 1), ("B", "ND", 4)]),
    ],
)
def test_lyrics_match_nd_code_only_after_it_is_delivered(
    spark, tmp_path, steps, counts
):
    data_dir = write_tables(
        tmp_path,
        src_songs=[
            make_song_row("A", "Ann", "One", load_timestamp(1)),
            make_song_row("B", "Bo", "Two", load_timestamp(1)),
        ],
        src_words=[("w", "we", load_timestamp(1)), ("ND", "nd", load_timestamp(2))],
        src_lyrics=[
            ("A", "ND", "1", load_timestamp(1)),
            ("ND", "w", "2", load_timestamp(1)),
            ("B", "ND", "4", load_timestamp(2)),
        ],
    )
    facts = with_dimensions(refresh_mart(spark, data_dir, None, steps))
    assert_rows(facts.select("song_code", "word_code", "word_count"), counts)


def test_key_conflict_check_rejects_conflicting_counts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        src_lyrics=[
            ("T", "w", "1", load_timestamp(1)),
            ("T", "w", "2", load_timestamp(1)),
        ],
    )
    with pytest.raises(ConstraintViolation, match="ambiguous merge"):
        refresh_mart(spark, data_dir, None, [fail_on_key_conflicts, *STANDARD_STEPS])


def test_stored_tables_satisfy_constraints(mart):
    enforce_constraints(mart, MART_TABLES)


def test_fact_table_matches_source_view(mart):
    assert_rows(mart.read(FACT), to_sorted_rows(lyrics_view(mart)))


def test_refresh_quarantines_invalid_rows(mart, odd_dir):
    assert_matches_sql(
        mart.read(REJECTED_ROWS), odd_dir, load_job_sql("history_rejected_rows")
    )


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_surrogate_keys_are_positive_stable_and_match_dimension(mart, dimension):
    def get_ids_by_code(snapshot, table) -> dict:
        return dict(snapshot.read(table).select(dimension.code, dimension.id).collect())

    final_ids = get_ids_by_code(mart, dimension.normalized)
    assert (
        get_ids_by_code(
            mart.as_of(to_epoch_micros(load_timestamp(1))), dimension.normalized
        ).items()
        <= final_ids.items()
    )
    assert get_ids_by_code(mart, dimension.table) == final_ids
    assert final_ids.pop("ND") == -1 and min(final_ids.values()) > 0


def test_each_load_writes_exactly_the_changed_fact_rows(mart, odd_dir):
    expected_feed = select(odd_dir, "FROM view_feed")
    for load_ts in map(load_timestamp, (2, 4, 5)):
        snapshot = mart.as_of(to_epoch_micros(load_ts))
        changes = with_dimensions(snapshot, snapshot.feed(FACT))
        actual = change_feed(changes, ["song_code", "word_code"], FACT.values)
        expected = [(*row[1:4], row[-1]) for row in expected_feed if row[0] == load_ts]
        assert_rows(actual.drop("genre_id", "artist_id", "first_batch"), expected)
        assert snapshot.fed_images(FACT) == len(expected)


def test_unchanged_load_writes_no_rows(mart):
    snapshot = mart.as_of(to_epoch_micros(load_timestamp(3)))
    assert not any(snapshot.fed_rows(table) for table in MART_TABLES)


def test_facts_from_stored_history_match_sources(mart, odd_dir):
    history = History.from_warehouse(mart)
    facts = history.facts(history.songs_with_genre()).select(*FACT_COLUMNS_WITH_CODES)
    assert_matches_sql(facts, odd_dir, load_job_sql("rebuild_fact_table"))


def test_tables_and_views_can_be_queried_in_sql(spark, mart, odd_dir):
    register_views(mart)
    genres = run_sql(odd_dir, load_job_sql("refresh_fact_table"))[
        "genre_code"
    ].to_pylist()
    assert spark.table("fct_word_counts").count() == len(genres)
    assert spark.table("vw_resolved_word_counts").count() == len(genres) - genres.count(
        "ND"
    )


def test_rebuild_rejects_incrementally_refreshed_star_schema(mart):
    with pytest.raises(ValueError, match="refreshed incrementally"):
        rebuild_star(mart, History.from_warehouse(mart))


def test_incremental_runs_resume_after_compaction_and_repair(spark, tmp_path):
    data_dir = tmp_path / "data"
    warehouse_dir = str(tmp_path / "warehouse")
    write_tables(
        data_dir,
        src_songs=[
            make_song_row("A", "Ann", "One", load_timestamp(1)),
            make_song_row("B", "Bo", "Two", load_timestamp(1)),
        ],
        src_words=[("w", "we", load_timestamp(1))],
        src_genres=[("A", "Rock", load_timestamp(1))],
        src_lyrics=[
            ("A", "w", "3", load_timestamp(1)),
            ("B", "w", "1", load_timestamp(1)),
            ("C", "w", "7", load_timestamp(1)),
        ],
    )
    first_run = refresh_mart(spark, str(data_dir), warehouse_dir)
    initial_ids = set(first_run.read(T_SONGS).select("song_code", "song_id").collect())
    first_run.compact(MART_TABLES, max_parts=0)
    write_tables(
        data_dir,
        src_songs=[
            make_song_row("A", "Ann", "One (live)", load_timestamp(2)),
            make_song_row("C", "Cy", "Three", load_timestamp(2)),
        ],
        src_genres=[("A", "Pop", load_timestamp(2)), ("B", "Folk", load_timestamp(2))],
        src_lyrics=[
            ("B", "w", "5", load_timestamp(2)),
            ("C", "w", "7", load_timestamp(2)),
        ],
    )
    facts = jobs.refresh_fact_table(spark, str(data_dir), warehouse_dir)
    assert_rows(facts, [("A", "w", "ANN", "POP", 3), ("B", "w", "BO", "ND", 5)])

    warehouse = Warehouse(spark, warehouse_dir)
    assert_rows(repair_genres(warehouse), [("B", "ND", "FOLK", load_timestamp(2))])
    assert_rows(repair_genres(warehouse), [])
    resume(warehouse)
    facts = with_dimensions(warehouse).select(*FACT_COLUMNS_WITH_CODES)
    assert_rows(facts, [("A", "w", "ANN", "POP", 3), ("B", "w", "BO", "FOLK", 5)])
    final_ids = set(warehouse.read(T_SONGS).select("song_code", "song_id").collect())
    ((new_code, new_id),) = final_ids - initial_ids
    assert (
        initial_ids < final_ids
        and new_code == "C"
        and new_id > max(song_id for _, song_id in initial_ids)
    )
