from cdcmart.plans.history.stage import append_loads
from cdcmart.schema import LYRICS, STG_LYRICS
from cdcmart.sources.tables import read_sources
from cdcmart.storage.warehouse import Warehouse
from tests.volume.meter import FACT_ROW_COUNT, LOADS, count_fact_shuffle_passes


def test_history_is_not_reshuffled_per_pending_load(spark, reloads_dir, write_shuffles):
    warehouse = Warehouse(spark)
    append_loads(warehouse, read_sources(spark, reloads_dir, [LYRICS]))
    assert warehouse.row_count(STG_LYRICS) == FACT_ROW_COUNT
    assert count_fact_shuffle_passes(write_shuffles) <= LOADS
