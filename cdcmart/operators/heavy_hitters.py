"""Heavy hitter detection in bounded memory, using Spark's mergeable frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr


def heavy_hitters(df: DataFrame, min_share: float) -> DataFrame:
    """Return each `item` guaranteed to make up at least `min_share` of `group_rows` in its `grp`.

    Every item with at least 1.5 times that share is found, and the error in its `frequency` is less
    than `min_share / 4` of the group's rows. Memory per task depends only on `min_share`.
    """
    top_k = math.ceil(1 / min_share)
    max_tracked = math.ceil(12 / min_share)
    return (
        df.groupBy("grp")
        .agg(
            expr(f"approx_top_k(item, {top_k}, {max_tracked}) AS top"),
            count("*").alias("group_rows"),
        )
        .selectExpr("grp", "inline(top) AS (item, frequency)", "group_rows")
        .filter(col("frequency") >= 1.25 * min_share * col("group_rows"))
    )
