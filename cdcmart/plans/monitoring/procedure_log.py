"""Aggregations over a procedure log: the `log_events` table or a warehouse's audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count_if,
    lit,
    regexp_extract,
    unix_micros,
    when,
)

from cdcmart.functions.times import utc_date, utc_hour
from cdcmart.sources.tables import LOG_EVENTS, read_table
from cdcmart.storage.audit import COMPLETED, STARTED

# Patterns for extracting SQLSTATE codes and row counts from log messages.
SQLSTATE_PATTERN = r"SQLSTATE ([0-9A-Z]{5})\z"
ROW_COUNT_PATTERN = (
    r"\ARows (affected|deleted|inserted) for ([A-Za-z0-9_]+): ([0-9]{1,15})\z"
)


def summarize_calls(events: DataFrame) -> DataFrame:
    """Deduplicate events and return one row per call with its duration, status and SQLSTATE."""
    message = col("message")
    is_error = col("severity") == "ERROR"
    started_ts = F.min(when(message == STARTED, col("event_ts")))
    elapsed_micros = unix_micros(F.max("event_ts")) - unix_micros(started_ts)
    status = (
        when(bool_or(is_error), "failed")
        .when(bool_or(message == COMPLETED), "succeeded")
        .otherwise("unfinished")
    )
    has_sqlstate = is_error & message.rlike(SQLSTATE_PATTERN)
    sqlstate = when(has_sqlstate, regexp_extract(message, SQLSTATE_PATTERN, 1))
    return (
        events.distinct()
        .groupBy("call_id")
        .agg(
            F.min("deployment").alias("deployment"),
            F.min("procedure_name").alias("procedure_name"),
            started_ts.alias("started_ts"),
            F.max("event_ts").alias("last_ts"),
            call_function("div", elapsed_micros, lit(1000)).alias("duration_ms"),
            status.alias("status"),
            F.min(sqlstate).alias("sqlstate"),
            F.count("*").alias("events"),
        )
    )


def daily_row_counts(events: DataFrame) -> DataFrame:
    """Deduplicate events and aggregate row counts by UTC day, deployment, table and action."""
    action, table, count = (
        regexp_extract("message", ROW_COUNT_PATTERN, i) for i in (1, 2, 3)
    )
    return (
        events.filter(col("message").rlike(ROW_COUNT_PATTERN))
        .distinct()
        .withColumn("row_count", count.try_cast("bigint"))
        .groupBy(
            utc_date("event_ts").alias("event_date"),
            "deployment",
            table.alias("target_table"),
            action.alias("action"),
        )
        .agg(
            F.count("*").alias("statements"),
            F.sum("row_count").alias("total_rows"),
            F.max("row_count").alias("max_rows"),
        )
    )


def hourly_outcomes(distinct_events: DataFrame) -> DataFrame:
    """Count events, starts, completions and errors per UTC hour and procedure."""
    return distinct_events.groupBy(
        utc_hour("event_ts").alias("hour_start"), "procedure_name"
    ).agg(
        F.count("*").alias("events"),
        count_if(col("message") == STARTED).alias("starts"),
        count_if(col("message") == COMPLETED).alias("completions"),
        count_if(col("severity") == "ERROR").alias("errors"),
    )


def log_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the procedure log: one row per call with its duration, status and SQLSTATE."""
    return summarize_calls(read_table(spark, data_dir, LOG_EVENTS))


def log_daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load volumes from the procedure log by deployment, table and action."""
    return daily_row_counts(read_table(spark, data_dir, LOG_EVENTS))
