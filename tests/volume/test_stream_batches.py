from cdcmart.plans.mart.stages import mart_consumers, open_mart
from cdcmart.plans.normalize.stage import OUT_OF_ORDER_STEPS
from cdcmart.schema import FACT
from cdcmart.sources.tables import read_sources
from cdcmart.streaming.history import merge_history
from cdcmart.streaming.mart import MART_SINK
from tests.volume.meter import FACT_ROW_COUNT, LOADS, count_fact_shuffle_passes


def test_first_batch_avoids_self_join(spark, reloads_dir, write_shuffles):
    mart = open_mart(spark)
    with mart.transaction(MART_SINK.stage, 0) as tx:
        merge_history(tx, read_sources(spark, reloads_dir))
    mart.catch_up(mart_consumers(OUT_OF_ORDER_STEPS))
    assert mart.row_count(FACT) == FACT_ROW_COUNT
    assert count_fact_shuffle_passes(write_shuffles) <= LOADS + 4
