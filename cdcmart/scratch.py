"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cdcmart.folder import Folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_dir(spark)).temporary_child("cdcmart")


def materialize(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write `rows` to temporary Parquet files and read them back to truncate the lineage."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(path)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, expr("count(*) AS rows")))
    return materialized_df, observation.get["rows"]
