"""Export a source as CSV that round-trips through the loader unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, timestamp_micros

from cdcmart.functions.times import timestamp_from_micros
from cdcmart.schema import SONGS, Source
from cdcmart.sources.csv_files import read_csv, write_csv
from cdcmart.sources.tables import collect_load_timestamps, read_table
from cdcmart.storage.exports import export_folder, replace_export
from cdcmart.storage.transaction import Transaction
from cdcmart.storage.warehouse import Stage, Warehouse


def export_source(warehouse: Warehouse, source: Source, delivered: DataFrame) -> None:
    """Overwrite `exports/<source>` with CSV files partitioned by load."""

    def export_load(tx: Transaction, url: str, load: int) -> None:
        df = delivered.filter(col("load_ts") == timestamp_from_micros(load)).select(
            *source.columns
        )
        tx.log.count(source.name, "exported", write_csv(df, f"{url}/load={load}"))

    with warehouse.transaction(Stage(f"export_{source.name}")) as tx:
        with replace_export(warehouse.folder, source.name) as url:
            tx.concurrently(
                partial(export_load, tx, url, load)
                for load in collect_load_timestamps(delivered)
            )


def read_export(warehouse: Warehouse, source: Source) -> DataFrame:
    """Read the exported rows as strings, parsing `load_ts` from the partition directory name."""
    partition_dirs = export_folder(warehouse.folder, source.name).glob("load=*")
    df = read_csv(warehouse.spark, partition_dirs, source.columns)
    load = regexp_extract("file_path", r"/load=(-?[0-9]+)/[^/]+$", 1).cast("bigint")
    return df.select(*source.columns, timestamp_micros(load).alias("load_ts"))


def export_csv_roundtrip(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the song source as CSV and read it back. The result is identical to the source."""
    warehouse = Warehouse(spark, warehouse_dir)
    export_source(warehouse, SONGS, read_table(spark, data_dir, SONGS.delivered))
    return read_export(warehouse, SONGS)
