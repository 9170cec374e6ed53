"""Validate the declared constraints of stored tables, which Parquet itself does not enforce."""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

from cdcmart.operators.joins import union_all
from cdcmart.operators.layout import repartition_with_salt, grouping_columns
from cdcmart.schema import FACT, MAX_TEXT_LENGTH, STG_LYRICS, T_LYRICS, Table
from cdcmart.storage.snapshot import Snapshot

# Tables whose first two key columns identify a song and a word.
_SONG_WORD_GRAIN_TABLES = (STG_LYRICS, T_LYRICS, FACT)


class ConstraintViolation(Exception):
    """Raised when tables about to be published violate their constraints."""


def _check_column_rules(df: DataFrame) -> DataFrame:
    checks = [
        f"struct('not_null', '{c}', count_if({c} IS NULL))" for c in df.columns
    ] + [
        f"struct('max_length', '{c}', count_if(length({c}) > {MAX_TEXT_LENGTH}))"
        for c, dtype in df.dtypes
        if dtype == "string"
    ]
    return df.selectExpr(f"array({', '.join(checks)}) AS results").selectExpr(
        "inline(results)"
    )


def _check_uniqueness(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    duplicate_count = "coalesce(sum(count - 1), 0)"
    counts_df = df.groupBy(*grouping_columns(df, key_columns)).count()
    return counts_df.selectExpr(
        "'unique'", f"'{', '.join(key_columns)}'", duplicate_count
    )


def _check_foreign_key(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    orphans_df = df.groupBy(column).count().join(parent_df, column, "left_anti")
    return orphans_df.selectExpr(
        "'foreign_key'", f"'{column}'", "coalesce(sum(count), 0)"
    )


def _iter_constraint_checks(snapshot: Snapshot, table: Table) -> Iterator[DataFrame]:
    df = snapshot.read(table)
    yield _check_column_rules(df)
    keyed_df = (
        repartition_with_salt(df, table.key[:2])
        if table in _SONG_WORD_GRAIN_TABLES
        else df
    )
    yield _check_uniqueness(keyed_df, table.key)
    if table.id_column:
        yield _check_uniqueness(df, [table.id_column])
    for column, parent in table.parents:
        yield _check_foreign_key(df, column, snapshot.read(parent))


def count_violations(snapshot: Snapshot, tables: Iterable[Table]) -> DataFrame:
    """Return the number of violating rows for each table, rule and column(s)."""
    return union_all(
        df.selectExpr(f"'{table.name}'", "*").toDF(
            "table_name", "rule", "subject", "violations"
        )
        for table in tables
        for df in _iter_constraint_checks(snapshot, table)
    )


def enforce_constraints(
    snapshot: Snapshot, tables: Iterable[Table], tolerated: Container[str] = ()
) -> None:
    """Raise `ConstraintViolation` if any rule not listed in `tolerated` is violated."""
    violations = count_violations(snapshot, tables).filter("violations > 0").collect()
    errors = [row for row in violations if row.rule not in tolerated]
    if errors:
        messages = [
            f"{r.table_name} {r.rule} ({r.subject}): {r.violations} row(s)"
            for r in errors
        ]
        raise ConstraintViolation("; ".join(messages))
