"""Collect shuffle metrics from the Exchange nodes of a physical plan."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

SONGS, WORDS_PER_SONG, LOADS = 100, 40, 2
FACT_ROW_COUNT = SONGS * WORDS_PER_SONG


class Shuffle(NamedTuple):
    rows: int
    columns: dict[str, str]
    size: int


def _iter_exchanges(node) -> Iterator[Shuffle]:
    name = node.nodeName()
    if name == "Exchange":
        columns = {
            f.name(): f.dataType().simpleString() for f in node.schema().fields()
        }
        row_count = node.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(
            row_count, columns, node.metrics().apply("shuffleBytesWritten").value()
        )
    if name == "AdaptiveSparkPlan":
        yield from _iter_exchanges(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_exchanges(node.plan())
    for i in range(node.children().size()):
        yield from _iter_exchanges(node.children().apply(i))


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute the DataFrame's plan and return the metrics for each shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(_iter_exchanges(execution.executedPlan()))


def count_fact_shuffle_passes(shuffles: Iterable[Shuffle]) -> int:
    """Sum shuffle sizes in whole multiples of the fact row count. Smaller shuffles count as zero."""
    return sum(shuffle.rows // FACT_ROW_COUNT for shuffle in shuffles)
