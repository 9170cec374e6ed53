"""Test that streaming results are independent of micro-batch boundaries, ordering and restarts."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from cdcmart import jobs
from cdcmart.storage.warehouse import Warehouse
from tests.samples import (
    load_timestamp,
    generate_edge_case_tables,
    make_song_row,
    write_tables,
)

STREAMS = [name for name in jobs.__all__ if name.startswith("stream_")]


def make_micro_batches() -> list[dict[str, list[tuple]]]:
    """Split the edge-case tables into three micro-batches (large, tiny, large). The first excludes load 1."""
    rng = random.Random(2)
    batches = [defaultdict(list) for _ in range(3)]
    for table_name, rows in generate_edge_case_tables().items():
        for row in rows:
            (batch,) = rng.choices(
                batches, [0 if row[-1] == load_timestamp(1) else 70, 1, 29]
            )
            batch[table_name].append(row)
    return batches


def delete_last_checkpoint_commit(warehouse_dir: Path) -> None:
    """Simulate a crash after a batch is published but before it is committed to the checkpoint."""
    last_commit = max(warehouse_dir.glob("checkpoints/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("stream_word_totals", {"current_counts": 5}),
        ("stream_refresh_mart", {"t_lyrics": 5, "t_words": 1}),
    ],
)
def test_micro_batch_merges_only_affected_keys(spark, tmp_path, name, expected):
    data_dir = tmp_path / "data"
    warehouse_dir = str(tmp_path / "warehouse")
    for load_number, words in ((1, "abcdefgh"), (2, "abcde")):
        write_tables(
            data_dir,
            src_songs=[make_song_row("T", "Ann", "One", load_timestamp(load_number))],
            src_words=[
                (w, str(load_number), load_timestamp(load_number))
                for w in (words if load_number == 1 else "a")
            ],
            src_lyrics=[
                ("T", word, str(load_number), load_timestamp(load_number))
                for word in words
            ],
        )
        getattr(jobs, name)(spark, str(data_dir), warehouse_dir)
    affected = (
        Warehouse(spark, warehouse_dir)
        .audit()
        .filter("batch = 1 AND metric = 'affected'")
    )
    assert (
        expected.items()
        <= dict(affected.select("table_name", "value").collect()).items()
    )
