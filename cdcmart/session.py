"""Recommended Spark session configuration. The jobs do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Row count metrics for writes are reported through this queue, so it must not overflow.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # A refresh reuses the same few hundred generated classes for every load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    # Use small partitions so that scans and shuffles of a few megabytes still use all cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Avoid zeroing a 64 MB memory page for every small task.
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "8g",
    # Prefer GC throughput over short pauses, enlarge the code cache for generated code, and reduce
    # process launch overhead, since Hadoop spawns chmod for every local file.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:NewSize=1g -XX:ReservedCodeCacheSize=1g "
        "-XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
    ),
}


def get_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit cluster, or locally if `local_cores` is set."""
    conf = dict(SETTINGS)
    if local_cores:
        conf |= LOCAL_SETTINGS
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf |= settings or {}
    return SparkSession.builder.appName("cdcmart").config(map=conf).getOrCreate()
