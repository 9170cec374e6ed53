"""Verifying and repairing a mart that is refreshed incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcmart.plans.mart.stages import mart_consumers, refresh_mart
from cdcmart.plans.mart.views import FACT_COLUMNS_WITH_CODES, with_dimensions
from cdcmart.plans.normalize.stage import remerge_all, repair_transaction
from cdcmart.schema import FACT, HISTORY_TABLES, NORMALIZED_TABLES, STAR_TABLES
from cdcmart.storage.constraints import count_violations
from cdcmart.storage.warehouse import Warehouse


def repair_mart(warehouse: Warehouse) -> DataFrame:
    """Repair a refreshed mart to match a rebuild, keeping surrogate keys; return fact changes."""
    with repair_transaction(warehouse) as tx:
        remerge_all(tx)
    warehouse.catch_up(mart_consumers())
    return warehouse.as_of(tx.batch).feed(FACT)


def repair_fact_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh, backfill dropped lyrics and update stale genres in place; return repaired rows."""
    warehouse = refresh_mart(spark, data_dir, warehouse_dir)
    repaired_facts = repair_mart(warehouse)
    repair_type = "IF(before IS NULL, 'restored', 'genre_changed') AS repair"
    return with_dimensions(warehouse, repaired_facts).selectExpr(
        *FACT_COLUMNS_WITH_CODES, repair_type
    )


def check_mart_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh, then count not-null, length, uniqueness and foreign key violations in all tables."""
    warehouse = refresh_mart(spark, data_dir, warehouse_dir)
    return count_violations(
        warehouse, (*HISTORY_TABLES, *NORMALIZED_TABLES, *STAR_TABLES)
    )
