"""Latest row per key and first/last row per key in a given order.

The latest row of a key by date uses one ``max_by`` per value column: a plain
hash aggregate with partial (map-side) aggregation and no sort, so a hot key is
combined on the map side before the shuffle.  Because the stored facts hold at
most one distinct row per key and date, copies of a row do not change it.

First/last row in an arbitrary order uses ``row_number`` with a filter, which
Spark turns into a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


#: Rows of a fact table that one task joins, sorts and groups.
TASK_ROWS = 2_000_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks of TASK_ROWS rows df fills; of a Parquet table only the footers are read."""
    return max(1, -(-df.count() // TASK_ROWS))


def spread_by_key(df: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """df dealt out by a key that no large share of its rows has in common.

    Histories compress to a few bytes a row, so adaptive execution, which goes
    by bytes, would hand many millions of rows to one task.  Joins and groups
    that include the key keep this layout and need no further shuffle.
    """
    tasks = tasks or tasks_for(df)
    return df.repartition(tasks, key) if tasks > 1 else df


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str], *, keep_order_col: bool = True
) -> DataFrame:
    """One row per key: the values of its row with the greatest ``order_col``."""
    aggs = [F.max_by(c, order_col).alias(c) for c in value_cols]
    if keep_order_col:
        aggs = [F.max(order_col).alias(order_col)] + aggs
    out = df.groupBy(*keys).agg(*aggs)
    ordered = list(keys) + ([order_col] if keep_order_col else []) + list(value_cols)
    return out.select(*ordered)


def _ranked(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row of every key in ``order`` (ties broken arbitrarily)."""
    rn = "__first_rank"
    return df.withColumn(rn, _ranked(df, keys, order)).filter(F.col(rn) == 1).drop(rn)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the last row of every key in ``order``."""
    return first_per_key(df, keys, [c.desc() if isinstance(c, Column) else F.col(c).desc() for c in order])


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of every group in ``order``.

    The filter on ``row_number`` is planned as a ``WindowGroupLimit`` on both
    sides of the shuffle, so at most ``n`` rows per group and map task move,
    however large one group is.
    """
    rn = rank_col or "__group_rank"
    out = df.withColumn(rn, _ranked(df, groups, order)).filter(F.col(rn) <= n)
    return out if rank_col else out.drop(rn)


def last_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the last row in ``order``, as one aggregate.

    ``max_by`` with the order columns as a struct is combined on the map side,
    so a key holding a large share of the rows (one owner in a listing) never
    moves whole into one task, unlike a window partitioned by that key.
    """
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("__last"))
    return picked.select(*keys, *[F.col(f"__last.{v}").alias(v) for v in values])


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column], rank_col: str = "rank", tasks: int = 1) -> DataFrame:
    """1-based position of every row within its group in ``order`` (a total order).

    ``tasks`` above 1 is the number of tasks that sort the rows, else Spark chooses.

    A window partitioned by the group would sort one hot group in a single
    task.  Instead the rows are range-partitioned on (group, order), which
    splits a large group over many partitions; each row's position inside its
    partition comes from ``monotonically_increasing_id``, and a small table of
    per-(group, partition) counts turns it into the position in the group.
    That table has at most one row per group and partition, so the final join
    is balanced even when one group holds most rows.
    """
    mid, part, pos, first_pos, before = "__mid", "__part", "__pos", "__first_pos", "__before"
    by = [*[F.col(g).asc_nulls_last() for g in groups], *order]
    ordered = (
        (df.repartitionByRange(tasks, *by) if tasks > 1 else df.repartitionByRange(*by))
        .sortWithinPartitions(*by)
        .withColumn(mid, F.monotonically_increasing_id())
        .withColumn(part, F.shiftright(F.col(mid), 33))
        .withColumn(pos, F.col(mid).bitwiseAND(F.lit((1 << 33) - 1)))
    )
    # Range limits are sampled anew on every evaluation, so the numbered rows are saved once for both sides.
    checkpoint_dir(df.sparkSession)
    ordered = ordered.checkpoint()
    spans = ordered.groupBy(*groups, part).agg(
        F.count(F.lit(1)).alias("__n"), F.min(pos).alias(first_pos)
    )
    offsets = spans.select(
        *groups,
        part,
        first_pos,
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(before),
    )
    keyed = ordered.alias("r").join(
        offsets.alias("o"),
        [F.col(f"r.{g}").eqNullSafe(F.col(f"o.{g}")) for g in groups] + [F.col(f"r.{part}") == F.col(f"o.{part}")],
    )
    ranked = keyed.select(
        "r.*", (F.col(f"o.{before}") + F.col(f"r.{pos}") - F.col(f"o.{first_pos}") + 1).cast("int").alias(rank_col)
    )
    return ranked.drop(mid, part, pos)
