"""Keyed set operations: insert-if-absent, upsert and surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def insert_if_absent(new: DataFrame, stored: DataFrame, keys: Sequence[str], stored_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet: the rows an insert would add.

    Stored rows never change, so this is an anti join on the key.  The stored
    table is probed with the batch's keys first (a semi join whose build side
    is the batch): when the batch is small, adaptive execution broadcasts its
    keys and the stored table is only scanned, never shuffled; a large batch
    falls back to a sort-merge join.
    """
    stored_keys = list(stored_keys or keys)
    candidates = new.select(*keys).distinct()
    right = stored.select(*[F.col(s).alias(k) for s, k in zip(stored_keys, keys)])
    existing = right.join(candidates, list(keys), "left_semi").distinct()
    return new.join(existing, list(keys), "left_anti")


def upsert(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in ``new``, plus all of ``new``."""
    return stored.join(new.select(*keys), list(keys), "left_anti").unionByName(new)


def assign_surrogate_ids(df: DataFrame, order_col: str, id_col: str, offset: int) -> DataFrame:
    """Numbers the rows of ``df`` ``offset + 1, offset + 2, ...`` in ``order_col`` order.

    The rows are range-partitioned and sorted; ``monotonically_increasing_id``
    then holds the partition index and the position inside it.  Each
    partition's start is the running sum of the sizes of the partitions before
    it.  Only the per-partition counts (one row per partition) are combined in
    one place, so no task ever sees all rows.
    """
    mid, part, local, start = "__mid", "__part", "__local", "__start"
    numbered = (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn(mid, F.monotonically_increasing_id())
        .withColumn(part, F.shiftright(F.col(mid), 33))
        .withColumn(local, (F.col(mid).bitwiseAND(F.lit((1 << 33) - 1)) + 1))
    )
    # Range limits are sampled anew on every evaluation, so the numbered rows are saved once for both sides.
    checkpoint_dir(df.sparkSession)
    numbered = numbered.checkpoint()
    sizes = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select(
        part,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(start),
    )
    return (
        numbered.join(F.broadcast(starts), part)
        .withColumn(id_col, (F.lit(int(offset)) + F.col(start) + F.col(local)).cast("bigint"))
        .drop(mid, part, local, start)
    )
