from pyspark.sql.functions import spark_partition_id

from cdcmart.plans.refresh.chain import forced_deliveries
from cdcmart.storage.warehouse import Warehouse


def test_single_split_delivery_is_parsed_by_multiple_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    delivery_size = 50_000
    lines = spark.range(2 * delivery_size, numPartitions=2).selectExpr(
        "'words.csv' AS file_name",
        f"id % {delivery_size} + 1 AS line_no",
        "'a,b' AS line_text",
        "'words' AS source_name",
        f"timestamp_micros(id DIV {delivery_size}) AS load_ts",
    )
    (delivery,) = forced_deliveries(Warehouse(spark), lines, [1])
    partition_sizes = [
        n for _, n in delivery.lines.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == delivery_size
        and max(partition_sizes) < delivery_size / 2
    )
