from pyspark.sql import functions as F

from cdcmart.operators.layout import ID_SALT_BUCKETS
from cdcmart.plans.mart.stages import refresh_mart
from cdcmart.schema import T_LYRICS


def test_files_per_song_stay_bounded_with_more_shuffle_partitions(
    spark, reloads_dir, settings
):
    settings({"spark.sql.shuffle.partitions": "16"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lyrics = spark.read.parquet(
        *refresh_mart(spark, reloads_dir, None).locations(T_LYRICS)
    )
    files_per_song = (
        lyrics.select("song_id", "_metadata.file_path")
        .distinct()
        .groupBy("song_id")
        .count()
    )
    assert files_per_song.agg(F.max("count")).first()[0] <= ID_SALT_BUCKETS
