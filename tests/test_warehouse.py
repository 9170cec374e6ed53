"""Test warehouse commits, change feeds, compaction and constraints."""

from operator import add
from pathlib import Path

import pytest
from pyspark import TaskContext

from cdcmart.plans.monitoring.procedure_log import summarize_calls
from cdcmart.schema import Table
from cdcmart.scratch import create_scratch_folder
from cdcmart.storage.constraints import (
    ConstraintViolation,
    count_violations,
    enforce_constraints,
)
from cdcmart.storage.warehouse import Consumer, Stage, Warehouse, PendingWork
from tests.compare import assert_rows

STOCK = Table("stock", "item string, amount bigint", ("item",))
ORDERS = Table(
    "orders", "order_no bigint, item string", ("order_no",), parents=(("item", STOCK),)
)
WRITER = Stage("writer", (STOCK, ORDERS))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.folder.url())


def upsert(warehouse: Warehouse, batch: int, rows: list[tuple], **options) -> None:
    with warehouse.transaction(WRITER, batch) as tx:
        tx.upsert(STOCK, tx.spark.createDataFrame(rows, STOCK.ddl), **options)


def test_upserts_store_only_changes_and_preserve_history(warehouse):
    upsert(warehouse, 1, [("a", 1), ("b", None), ("c", 3)])
    upsert(warehouse, 2, [("a", None), ("b", None), ("d", 4)])
    upsert(warehouse, 3, [("a", 1), ("b", 2)])
    reopened = reopen_warehouse(warehouse)
    assert_rows(reopened.read(STOCK), [("a", 1), ("b", 2), ("c", 3), ("d", 4)])
    assert reopened.row_count(STOCK) == 4
    snapshot = reopened.as_of(2)
    assert_rows(snapshot.read(STOCK), [("a", None), ("b", None), ("c", 3), ("d", 4)])
    assert_rows(
        snapshot.feed(STOCK).drop("batch"), [("a", None, {"amount": 1}), ("d", 4, None)]
    )


def test_small_upsert_combines_matching_rows_in_large_table(warehouse):
    upsert(warehouse, 1, [(str(i), 1) for i in range(100)])
    upsert(warehouse, 2, [("7", 2), ("new", 5)], combine={"amount": add}, at_most=2)
    assert_rows(warehouse.read(STOCK).filter("amount > 1"), [("7", 3), ("new", 5)])
    assert warehouse.read(STOCK).count() == 101


def test_failed_stage_is_rolled_back_and_logged(warehouse):
    upsert(warehouse, 1, [("a", 1)])
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), warehouse.transaction(
        WRITER, 2
    ) as tx:
        tx.replace(STOCK, tx.spark.sql("SELECT 'b' AS item, 2L AS amount"))
        tx.append(
            ORDERS, tx.spark.range(1).selectExpr("1 DIV id AS order_no", "'b' AS item")
        )
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert_rows(instance.read(STOCK), [("a", 1)])
        assert instance.position(WRITER) == 1
    calls = summarize_calls(warehouse.audit()).select("status", "sqlstate")
    assert_rows(calls, [("succeeded", None), ("failed", "22012")])


def test_retried_task_output_is_written_and_counted_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    df = spark.range(50_000, numPartitions=2).selectExpr(
        "string(id) AS item", "id AS amount"
    )
    with warehouse.transaction(WRITER, 1) as tx:
        tx.append(STOCK, df.mapInArrow(fail_on_first_attempt, STOCK.ddl))
    assert warehouse.row_count(STOCK) == warehouse.read(STOCK).count() == 50_000


def test_stale_writer_cannot_commit(warehouse):
    upsert(reopen_warehouse(warehouse), 1, [("a", 1)])
    with pytest.raises(FileExistsError):
        upsert(warehouse, 1, [("b", 2)])
    assert_rows(reopen_warehouse(warehouse).read(STOCK), [("a", 1)])


def test_consumers_process_each_batch_once_and_stop_on_failure(warehouse):
    for batch in (1, 2, 3, 4):
        upsert(warehouse, batch, [("a", batch)])
    processed_batches = {"first": [], "second": []}
    injected_failures = {("first", 3)}

    def make_consumer(name: str) -> Consumer:
        def process_batch(tx) -> None:
            if (name, tx.batch) in injected_failures:
                raise RuntimeError("made-up failure")
            processed_batches[name].append(tx.batch)

        return Consumer(
            Stage(name),
            [STOCK],
            prepare=lambda snapshot: PendingWork(
                int(snapshot.batch != 2), [process_batch]
            ),
        )

    consumers = [make_consumer("first"), make_consumer("second")]
    with pytest.raises(RuntimeError, match="made-up failure"):
        warehouse.catch_up(consumers)
    assert processed_batches == {"first": [1], "second": [1]}
    injected_failures.clear()
    reopen_warehouse(warehouse).catch_up(consumers)
    reopen_warehouse(warehouse).catch_up(consumers)
    assert processed_batches == {"first": [1, 3, 4], "second": [1, 3, 4]}


def test_compaction_preserves_rows_and_retains_obsolete_folders(warehouse):
    for batch in (1, 2, 3):
        upsert(warehouse, batch, [("a", batch), (f"new{batch}", 0)])
    old_locations = warehouse.locations(STOCK)
    warehouse.compact([STOCK], max_parts=2)
    upsert(warehouse, 4, [("new1", 9)])
    assert len(warehouse.parts(STOCK)) == 2
    assert_rows(
        reopen_warehouse(warehouse).read(STOCK),
        [("a", 3), ("new1", 9), ("new2", 0), ("new3", 0)],
    )
    assert sorted(warehouse.obsolete_folders()) == sorted(
        f"file:{url}" for url in old_locations
    )
    assert all(Path(url).exists() for url in old_locations)


def test_constraint_violations_are_counted_and_block_commit(spark, warehouse):
    orders = spark.createDataFrame([(1, "a"), (1, "x"), (2, "x")], ORDERS.ddl)
    upsert(warehouse, 1, [("a", None)])
    with pytest.raises(ConstraintViolation), warehouse.transaction(WRITER, 2) as tx:
        tx.append(ORDERS, orders)
        assert_rows(
            count_violations(tx, WRITER.tables).filter("violations > 0"),
            [
                ("stock", "not_null", "amount", 1),
                ("orders", "unique", "order_no", 1),
                ("orders", "foreign_key", "item", 2),
            ],
        )
        enforce_constraints(tx, WRITER.tables)
    assert reopen_warehouse(warehouse).row_count(ORDERS) == 0


def test_discard_deletes_only_folders_from_current_run(warehouse, tmp_path):
    current_run_dir = warehouse.folder.new_name("data/")
    for name in (f"{current_run_dir}/part", "data/earlier"):
        (tmp_path / name).mkdir(parents=True)
    for name in (
        "",
        "data",
        "data/earlier",
        f"{current_run_dir}/../earlier",
        f"{current_run_dir}/part",
    ):
        warehouse.folder.discard(name)
    assert set(tmp_path.rglob("*")) == {
        tmp_path / n for n in ("data", "data/earlier", current_run_dir)
    }


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert (
        first != second and first.startswith(checkpoint_dir) and first != checkpoint_dir
    )
