"""Test ties, reverts, late-arriving keys and files, and the event log against hand-computed rows."""

import re

import pytest

from cdcmart import folder, jobs
from cdcmart.plans.ingest.loading import count_stored_source_rows
from cdcmart.plans.mart.stages import open_mart
from cdcmart.schema import FACT, LYRICS, T_SONGS
from cdcmart.storage.receipts import DeliveryChanged
from cdcmart.storage.warehouse import Stage, Warehouse
from tests.compare import assert_rows, to_sorted_rows
from tests.samples import load_timestamp, make_song_row, write_tables

INITIAL_FILES = dict(
    songs="T,Ann,One,1,Ann,One", lyrics="T,w,2", words="w,we", genres="T,Pop"
)


def make_landed_lines(load_number: int, **files: str) -> list[tuple]:
    """Build one landed line per file. The source name is the file name without its "2" suffix."""
    return [
        (f"{load_number}/{name}", 2, text, name.strip("2"), load_timestamp(load_number))
        for name, text in files.items()
    ]


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    """Write sources where A's count is tied, corrected, then reverted; B's genre and song C arrive late."""
    return write_tables(
        tmp_path_factory.mktemp("story"),
        src_songs=[
            make_song_row("A", "Zed", "One", load_timestamp(1)),
            make_song_row("A", "ann", "One", load_timestamp(1)),
            make_song_row("B", "Bo", "Two", load_timestamp(1)),
            make_song_row("C", "Cy", "Three", load_timestamp(2)),
        ],
        src_words=[
            ("f", "friend", load_timestamp(1)),
            ("f", "Friend", load_timestamp(1)),
            ("x", "other", load_timestamp(1)),
        ],
        src_genres=[
            ("A", "Rock", load_timestamp(1)),
            ("A", "Pop", load_timestamp(1)),
            ("B", "Pop", load_timestamp(2)),
            ("C", "Pop", load_timestamp(1)),
        ],
        src_lyrics=[
            *[
                ("A", "f", count, load_timestamp(n))
                for n, count in ((1, "4"), (1, "+9"), (2, "3"), (3, "09"))
            ],
            ("B", "f", "5", load_timestamp(1)),
            ("C", "f", "7", load_timestamp(1)),
            ("C", "f", "7", load_timestamp(3)),
            ("C", "x", "3", load_timestamp(3)),
        ],
    )


ON_TIME_FACTS = [("A", "f", "ANN", "POP", 3), ("C", "x", "CY", "POP", 3)]
REPAIRED_FACTS = [("B", "f", "BO", "POP", 5), ("C", "f", "CY", "POP", 7)]
EXPECTED = {
    "refresh_fact_table": [*ON_TIME_FACTS, ("B", "f", "BO", "ND", 5)],
    "rebuild_fact_table": ON_TIME_FACTS + REPAIRED_FACTS,
    "stream_refresh_mart": ON_TIME_FACTS + REPAIRED_FACTS,
    "refresh_with_late_keys": [
        (*row, load_timestamp(n))
        for row, n in zip(ON_TIME_FACTS + REPAIRED_FACTS, (1, 3, 1, 2))
    ],
    "repair_fact_table": [
        (*REPAIRED_FACTS[0], "genre_changed"),
        (*REPAIRED_FACTS[1], "restored"),
    ],
    "fact_refresh_counts": [
        (load_timestamp(1), 0, 2, 2, 14),
        (load_timestamp(2), 1, 1, 2, 8),
        (load_timestamp(3), 0, 1, 3, 11),
    ],
    "dashboard_top_words": [("f", 1, "Friend", 15, 3), ("x", 2, "other", 3, 1)],
    "serve_dashboards_from_mart": [
        ("avg_word", "POP", "friend", None, None, 3, 1, 2, 3.0, 1.5),
        ("avg_word", "POP", "enemy", None, None, 0, 0, 2, None, 0.0),
        ("top_words", None, "f", "Friend", 1, 3, 1, None, None, None),
        ("top_words", None, "x", "other", 2, 3, 1, None, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_ties_reverts_and_late_keys(spark, story, name):
    assert_rows(getattr(jobs, name)(spark, story), EXPECTED[name])


def test_event_log_records_row_counts_and_error_codes(spark, tmp_path):
    lines = (
        make_landed_lines(1, **INITIAL_FILES)
        + make_landed_lines(2, lyrics="T,w")
        + make_landed_lines(3, **INITIAL_FILES)
    )
    lines += make_landed_lines(4, songs="T,Bo,One,1,Bo,One")
    event_log = jobs.refresh_event_log(
        spark, write_tables(tmp_path, landed_lines=lines)
    )
    messages_by_load = {}
    for load_ts, stage, _, _, message, error in to_sorted_rows(event_log):
        messages_by_load.setdefault(load_ts, {}).setdefault(stage, []).append(
            message or error
        )
    assert messages_by_load[load_timestamp(4)]["fact"] == [
        "Started",
        "Changed rows calculated: 2",
        "Rows deleted for fct_word_counts: 1",
        "Rows inserted for fct_word_counts: 1",
        "Procedure completed successfully",
    ]
    assert set(messages_by_load[load_timestamp(3)]) == {"load", "history"}
    ((start_message, error),) = messages_by_load[load_timestamp(2)].values()
    assert start_message == "Started"
    assert re.fullmatch(
        r"SQLCODE \d+, SQLERRM .*2/lyrics:2 \(field_count\), SQLSTATE 22000", error
    )


@pytest.mark.parametrize("late_day", [1, 2, 3])
def test_stored_history_raises_on_late_arriving_rows(spark, tmp_path, late_day):
    data_dir = tmp_path / "data"
    warehouse_dir = str(tmp_path / "warehouse")
    write_tables(
        data_dir,
        src_lyrics=[
            ("T", "w", "1", load_timestamp(1)),
            ("T", "w", "1", load_timestamp(3)),
        ],
    )
    jobs.history_lyrics(spark, str(data_dir), warehouse_dir)
    write_tables(data_dir, src_lyrics=[("T", "late", "1", load_timestamp(late_day))])
    with pytest.raises(DeliveryChanged, match=str(load_timestamp(late_day).date())):
        jobs.history_lyrics(spark, str(data_dir), warehouse_dir)


def test_source_reload_includes_previously_loaded_files(spark, tmp_path):
    data_dir = tmp_path / "data"
    warehouse_dir = str(tmp_path / "warehouse")
    write_tables(
        data_dir,
        landed_lines=make_landed_lines(1, **INITIAL_FILES)
        + make_landed_lines(2, **INITIAL_FILES),
    )
    assert jobs.load_source_tables(spark, str(data_dir), warehouse_dir).count() == 8
    write_tables(data_dir, landed_lines=make_landed_lines(1, lyrics2="T,late,1"))
    assert jobs.load_source_tables(spark, str(data_dir), warehouse_dir).count() == 9


def test_forced_reload_ingests_late_files_and_deletes_only_current_run_data(
    spark, tmp_path, monkeypatch
):
    late_files = dict(
        lyrics2="T,v,4", words2="v,via", songs2="S,Al,Two,2,Al,Two", genres2="S,Pop"
    )
    data_dir = write_tables(
        tmp_path / "data",
        landed_lines=make_landed_lines(1, **INITIAL_FILES, **late_files),
    )
    warehouse_dir = str(tmp_path / "warehouse")
    report = jobs.force_reload_deliveries(spark, data_dir, warehouse_dir).filter(
        "table_name = 'lyrics'"
    )
    expected = [(1, False, 1, 1, 1, 1), (2, False, 2, 1, 2, 2)]
    assert_rows(report.drop("load_ts", "table_name"), expected)
    song_ids = dict(
        Warehouse(spark, warehouse_dir)
        .read(T_SONGS)
        .select("song_code", "song_id")
        .collect()
    )
    assert song_ids["T"] < song_ids["S"]

    monkeypatch.setattr(folder, "_made_in_this_run", set())
    jobs.force_reload_deliveries(spark, data_dir, warehouse_dir)
    second_run = Warehouse(spark, warehouse_dir)
    assert (
        count_stored_source_rows(second_run)[LYRICS]
        == 2 * second_run.row_count(LYRICS.loaded)
        == 4
    )


def test_constraint_check_detects_injected_violations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", src_genres=[("T", "ß" * 200, load_timestamp(1))]
    )
    mart = open_mart(spark, str(tmp_path / "warehouse"))
    with mart.transaction(Stage("plant")) as tx:
        tx.append(
            FACT, spark.createDataFrame([(-1, 77, -1, -1, None, 0)] * 2, FACT.ddl)
        )
    assert_rows(
        jobs.check_mart_constraints(spark, data_dir, mart.folder.url()).filter(
            "violations > 0"
        ),
        [
            ("t_genres", "max_length", "genre_code", 1),
            ("dim_genres", "max_length", "genre_code", 1),
            ("fct_word_counts", "not_null", "word_count", 2),
            ("fct_word_counts", "unique", "song_id, word_id", 1),
            ("fct_word_counts", "foreign_key", "word_id", 2),
        ],
    )
