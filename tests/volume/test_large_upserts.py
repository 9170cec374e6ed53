from cdcmart.operators.joins import BROADCAST_ROWS
from cdcmart.operators.merge import keep_stored
from cdcmart.schema import Table
from cdcmart.storage.warehouse import Stage, Warehouse
from tests.compare import assert_rows


def test_large_upsert_does_not_shuffle_untouched_or_inserted_rows(request, spark):
    table = Table("counts", "id bigint, value bigint, first bigint", ("id",))
    warehouse = Warehouse(spark)
    row_count = BROADCAST_ROWS + 1
    update_count = 1000

    def upsert(batch: int, start_id: int) -> None:
        ids = spark.range(start_id, start_id + row_count).union(
            spark.sql("SELECT NULL")
        )
        df = ids.selectExpr("id", f"{batch}L AS value", f"{batch}L AS first")
        with warehouse.transaction(Stage("test"), batch) as tx:
            tx.upsert(table, df, {"first": keep_stored}, row_count + 1)

    upsert(0, 0)
    shuffles = request.getfixturevalue("write_shuffles")
    upsert(1, row_count - update_count)
    unmatched_count = row_count + 1 - update_count
    expected = [(0, 0, unmatched_count), (1, 0, update_count), (1, 1, unmatched_count)]
    assert_rows(warehouse.read(table).groupBy("value", "first").count(), expected)
    assert sum(shuffle.rows for shuffle in shuffles) < 5 * update_count
