"""Validity intervals from dated observations (type-2 history)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(
    observations: DataFrame, keys: Sequence[str], values: Sequence[str], date_col: str, priority_col: str | None = None
) -> DataFrame:
    """Collapses dated observations into versions with ``valid_from``/``valid_to``.

    Observations are ordered by date (and ``priority_col`` among equal dates).
    A version starts at the first observation of a key and whenever any value
    differs from the previous observation, NULL equal to NULL.  ``valid_to`` is
    the next version's ``valid_from`` and NULL for the latest one.

    Both windows share the partitioning by key, so this is one shuffle.
    """
    order = [F.col(date_col)] + ([F.col(priority_col)] if priority_col else [])
    w = Window.partitionBy(*keys).orderBy(*order)
    changed = None
    for v in values:
        diff = ~F.lag(F.col(v)).over(w).eqNullSafe(F.col(v))
        changed = diff if changed is None else (changed | diff)
    flagged = observations.withColumn("__starts", (F.row_number().over(w) == 1) | changed)
    starts = flagged.filter(F.col("__starts")).drop("__starts")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return starts.select(
        *keys,
        *values,
        F.col(date_col).alias("valid_from"),
        F.lead(F.col(date_col)).over(w2).alias("valid_to"),
    )
