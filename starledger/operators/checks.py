"""Constraint checks that return their violations as rows.

Parquet files carry no primary key, foreign key or NOT NULL constraint, so the
warehouse states them as queries: each returns the offending rows, and an
empty result means the constraint holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, required: Sequence[str]) -> DataFrame:
    """One row per required column: (table_name, column_name, violations).

    A single scan with one ``count_if`` per column, then an unpivot.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in required])
    return counts.unpivot([], list(required), "column_name", "violations").select(
        F.lit(table).alias("table_name"), "column_name", "violations"
    )


def key_text(df: DataFrame, keys: Sequence[str]):
    """The key as text: values joined by '|', dates as yyyy-MM-dd."""
    parts = []
    for c in keys:
        dtype = df.schema[c].dataType.typeName()
        v = F.date_format(F.col(c), "yyyy-MM-dd") if dtype == "date" else F.col(c).cast("string")
        parts.append(v)
    return F.concat_ws("|", *parts) if len(parts) > 1 else parts[0]


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows: (table_name, key_columns, key_value, n).

    The count is partially aggregated per map task, so a hot key moves once
    per task, not once per row.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return grouped.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        key_text(grouped, keys).alias("key_value"),
        F.col("n").cast("bigint").alias("n"),
    )


def orphans(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """References with no parent row: (table_name, column_name, value, n).

    Counts are pre-aggregated by value before the anti join, so a repeated
    orphan value crosses the shuffle once per map task.
    """
    values = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    missing = values.join(parent.select(F.col(parent_column).alias("value")), "value", "left_anti")
    return missing.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("value").cast("bigint").alias("value"),
        F.col("n").cast("bigint").alias("n"),
    )
