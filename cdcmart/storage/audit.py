"""Audit log of each stage's starts, writes, skips and failures.

Records share the procedure log's columns, so the monitoring reports can read either log. `DEBUG`
records carry detailed metrics in dedicated columns; the rest form the event log. All records are
written outside the stage's transaction so that failures are recorded too.
"""

from __future__ import annotations

import itertools
import json
import zlib
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, timestamp_micros

from cdcmart.folder import Folder
from cdcmart.schema import Table

AUDIT = Table(
    "audit",
    "call_id bigint, event_ts timestamp, deployment string, procedure_name string, "
    "severity string, message string, batch bigint, sequence_no bigint, table_name string, "
    "metric string, value bigint",
)

# Procedure log message templates.
STARTED = "Started"
COMPLETED = "Procedure completed successfully"
SKIPPED = "Skipped, no changes are waiting"
ROW_COUNT = "Rows {metric} for {table}: {value}"
CHANGED_ROWS = "Changed rows calculated: {value}"
FAILED = "SQLCODE {code}, SQLERRM {error}, SQLSTATE {state}"
GENERAL_ERROR_STATE = "P0000"


class StageLog:
    """Log buffer for a single stage run. `flush` appends buffered records to the audit table."""

    def __init__(self, folder: Folder, stage: str, batch: int):
        self._folder = folder
        self._lines: list[dict] = []
        self._sequence = itertools.count()
        self._figures: Counter[tuple[str, str]] = Counter()
        self._call = {
            "call_id": uuid4().int >> 65,
            "deployment": folder.url(),
            "procedure_name": stage,
            "batch": batch,
        }

    def add(self, message: str, severity: str = "INFO", **extra) -> None:
        event = {
            "event_ts": datetime.now(UTC).isoformat(),
            "sequence_no": next(self._sequence),
        }
        self._lines.append(
            dict(self._call, **event, **extra, severity=severity, message=message)
        )

    def count(self, table: str, metric: str, value: int) -> None:
        """Add `value` to a table metric and log it at `DEBUG` severity."""
        self._figures[table, metric] += value
        message = f"{table}: {value} {metric}"
        self.add(message, "DEBUG", table_name=table, metric=metric, value=value)

    def report(self, table: str, label: str, metric: str) -> None:
        """Write a metric's total to the event log, defaulting to 0 if it was never recorded."""
        self.add(
            ROW_COUNT.format(
                metric=label, table=table, value=self._figures[table, metric]
            )
        )

    def fail(self, error: Exception) -> None:
        """Log an error. The code is a checksum of its type, so errors can be counted by type."""
        error_type = type(error).__name__
        state = getattr(error, "sql_state", None)
        summary = f"{error_type}: {error}".splitlines()[0]
        if isinstance(error, PySparkException):
            error_type = error.getCondition() or error_type
            state = error.getSqlState()
        code = zlib.crc32(error_type.encode()) % 1_000_000
        state = state or GENERAL_ERROR_STATE
        self.add(FAILED.format(code=code, error=summary, state=state), "ERROR")

    def flush(self) -> None:
        records, self._lines = self._lines, []
        self._folder.create(
            f"{AUDIT.name}/{uuid4().hex}.json", "\n".join(map(json.dumps, records))
        )


def read_audit(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(AUDIT.ddl).json(folder.ensure_child(AUDIT.name))


def event_log(audit_df: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Return the non-`DEBUG` records of `stages`, numbered chronologically per load and stage."""
    window = Window.partitionBy("batch", "procedure_name").orderBy(
        "event_ts", "sequence_no"
    )
    df = audit_df.filter(
        col("procedure_name").isin(*stages) & (col("severity") != "DEBUG")
    )
    return df.select(
        timestamp_micros("batch").alias("load_ts"),
        col("procedure_name").alias("stage"),
        row_number().over(window).alias("line_no"),
        "severity",
        expr("IF(severity = 'ERROR', NULL, message) AS message"),
        expr("IF(severity = 'ERROR', message, NULL) AS error_text"),
    )


def table_metrics(audit_df: DataFrame, stage: str, **metrics: str) -> DataFrame:
    """Pivot a stage's `metrics` into columns, with one row per load and table.

    Failed runs are excluded: only a run that published logs the `stored` row count. The layer
    prefix is stripped from table names.
    """
    aggregates = [
        expr(f"sum(IF(metric = '{metric}', value, 0)) AS {column}")
        for column, metric in metrics.items()
    ]
    return (
        audit_df.filter(col("procedure_name") == stage)
        .groupBy("call_id", "batch", "table_name")
        .agg(expr("bool_or(metric = 'stored') AS published"), *aggregates)
        .filter("published")
        .selectExpr(
            "timestamp_micros(batch) AS load_ts",
            "regexp_replace(table_name, '^[a-z]+_', '') AS table_name",
            *metrics,
        )
    )


def stage_outcomes(audit_df: DataFrame) -> DataFrame:
    """Return the pending row count for each load and conditional stage, and whether it ran."""
    return (
        audit_df.filter("metric = 'pending' AND value IS NOT NULL")
        .select(
            timestamp_micros("batch").alias("load_ts"),
            col("procedure_name").alias("stage"),
            col("value").alias("pending_rows"),
            (col("message") == STARTED).alias("ran"),
        )
        .distinct()
    )
