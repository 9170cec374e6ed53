"""The facts as a document-term (song-by-word) matrix with an indexed vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from cdcmart.operators.joins import lookup_join
from cdcmart.operators.keys import assign_row_numbers
from cdcmart.operators.sparse import shard_count, sparse_vectors, task_count
from cdcmart.scratch import materialize, materialize_counted


def partition_and_sort_by_song(facts: DataFrame) -> DataFrame:
    """Partition counts by song and sort by word so that floating-point sums are deterministic."""
    counts = facts.select("song_code", "word_code", "word_count")
    return counts.repartition("song_code").sortWithinPartitions(
        "song_code", "word_code"
    )


class Corpus:
    """Fact rows materialised once for analyses that read them repeatedly.

    `stored` holds all facts, with song, word, count and the `keep` columns. `facts` holds those
    with a positive count. `words` is their vocabulary, with document frequency (`songs`) and a
    zero-based index (`word_no`), most frequent first. `entries` is `facts` joined to `words`.
    """

    def __init__(self, facts: DataFrame, keep: Sequence[str] = ()):
        self.spark = facts.sparkSession
        columns = ["song_code", "word_code", "word_count", *keep]
        self.stored, row_count = materialize_counted(facts.select(*columns))
        self.facts = self.stored.filter("word_count > 0")
        self.shards = shard_count(self.spark, row_count)
        doc_frequencies = self.facts.groupBy("word_code").agg(count("*").alias("songs"))
        vocabulary = doc_frequencies.withColumn("rarity", -col("songs"))
        self.words, self.vocabulary_size = assign_row_numbers(
            vocabulary, ["rarity", "word_code"], "word_no"
        )
        self.entries = lookup_join(self.facts, self.words, "word_code")

    @cached_property
    def song_count(self) -> int:
        return self.facts.select("song_code").distinct().count()

    def model_input(self, weighted_entries: DataFrame) -> DataFrame:
        """Assemble the `weight` values into one MLlib `features` vector per `song_code`.

        The vectors are written as structs in the `VectorUDT` storage layout and read back as
        vectors, which avoids a Python UDF.
        """
        entries = weighted_entries.withColumn("feature", col("word_no").cast("int"))
        # The vectors are expensive to process for their size, so repartition for more parallelism.
        repartitioned = entries.repartition(
            task_count(self.spark, self.shards), "song_code"
        )
        vector_struct = f"struct(0Y type, {self.vocabulary_size} size, features indices, weights values)"
        vectors = sparse_vectors(repartitioned, "song_code").selectExpr(
            "song_code", f"{vector_struct} features"
        )
        schema = StructType().add("song_code", "string").add("features", VectorUDT())
        return materialize(vectors, schema)
