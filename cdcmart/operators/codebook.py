"""Dictionary encoding of frequent values to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from cdcmart.operators.ranking import top_overall
from cdcmart.scratch import materialize

CODE = "_code"
MAX_CODES = 2**16 - 1


class Codebook:
    """Maps each of the `size` most frequent value combinations of `columns` to an integer `CODE`.

    All other values stay in their columns, so encoding is lossless for any input.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], size: int = MAX_CODES):
        self._columns = list(columns)
        counts = df.groupBy(*columns).count()
        ranked = top_overall(counts, [desc("count"), *columns], size, CODE)
        self._codes = broadcast(materialize(ranked.select(*columns, CODE)))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `CODE` and null out the values found in the codebook.

        Other values get a negative hash as their code, so it can still serve as a partition key.
        """
        unencoded = {
            column: when(isnull(CODE), col(column)) for column in self._columns
        }
        code = coalesce(CODE, -1 - pmod(F.hash(*self._columns), lit(MAX_CODES)))
        encoded = df.join(self._codes, self._columns, "left").withColumns(
            {**unencoded, CODE: code}
        )
        return encoded.select(*df.columns, CODE)

    def decode(self, df: DataFrame) -> DataFrame:
        lookup = self._codes.select(CODE, struct(*self._columns).alias("_listed"))
        values = {
            column: coalesce(column, f"_listed.{column}") for column in self._columns
        }
        return df.join(lookup, CODE, "left").withColumns(values).drop(CODE, "_listed")
