from cdcmart.operators.joins import BROADCAST_ROWS
from cdcmart.schema import Table
from cdcmart.storage.warehouse import Stage, Warehouse
from tests.compare import assert_rows
from tests.volume.meter import collect_shuffles


def test_reading_heavily_updated_table_shuffles_mostly_updated_keys(spark):
    table = Table("counts", "id bigint, value bigint", ("id",))
    warehouse = Warehouse(spark)
    row_count = 4 * BROADCAST_ROWS
    update_count = BROADCAST_ROWS + 1
    for batch, batch_size in enumerate([row_count, update_count]):
        with warehouse.transaction(Stage("test"), batch) as tx:
            tx.upsert(
                table, spark.range(batch_size).selectExpr("id", f"{batch}L AS value")
            )
    current_df = warehouse.read(table)
    assert_rows(
        current_df.groupBy("value").count(),
        [(0, row_count - update_count), (1, update_count)],
    )
    # Each updated key contributes its old row, its new row and its entry in the set of updated keys.
    assert (
        sum(shuffle.rows for shuffle in collect_shuffles(current_df))
        < 4.5 * update_count
    )
