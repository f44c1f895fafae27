"""Dates on which the star growth of a repository lastingly sped up or slowed down.

The daily rates of a repository are cut into phases such that the squared
differences from the phases' means, plus a price for every cut, are least.
Spark builds one short array of rates per repository; numpy finds the cuts of
many repositories at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .views import repo_daily_growth

#: Rates that a phase has at least.
SHORTEST = 7
#: Price of a cut, as a share of the squared differences without any cut.  No more than 1 / PRICE cuts can pay.
PRICE = 0.15
#: Plans whose totals differ by less, as the same share, count as equally good.
TIE = 1e-9
#: Repositories that are cut together.
TOGETHER = 1000


def best_cuts(rates: np.ndarray) -> list[list[int]]:
    """For each row of rates, the positions at which its later phases begin.

    Among equally good plans the fewest cuts win, then the earliest first cut,
    then the earliest next one.
    """
    rows, n = rates.shape
    most = min(int(1 / PRICE), n // SHORTEST - 1)
    if most < 1:
        return [[] for _ in range(rows)]
    x = rates - rates[:, :1]  # equal rates become exactly zero
    x = x - x.mean(axis=1, keepdims=True)
    start = np.zeros((rows, 1))
    sums, squares = np.hstack([start, x.cumsum(axis=1)]), np.hstack([start, (x * x).cumsum(axis=1)])

    def spread(begin: int, ends: np.ndarray, row=slice(None)) -> np.ndarray:
        total = sums[row][..., ends] - sums[row][..., begin, None]
        return np.maximum(squares[row][..., ends] - squares[row][..., begin, None] - total * total / (ends - begin), 0.0)

    # rest[k][:, i]: the least spread of the rates from i on with k more cuts
    rest = np.full((most + 1, rows, n + 1), np.inf)
    for i in range(n - SHORTEST, -1, -1):
        phase = spread(i, np.arange(i + SHORTEST, n + 1))
        rest[0][:, i] = phase[:, -1]
        for k in range(1, most + 1):
            rest[k][:, i] = (phase + rest[k - 1][:, i + SHORTEST :]).min(axis=1)
    whole = rest[0][:, 0]
    totals = rest[:, :, 0] + np.arange(most + 1)[:, None] * PRICE * whole
    limit = totals.min(axis=0) + TIE * whole
    fewest = (totals <= limit).argmax(axis=0)
    plans = []
    for row in range(rows):
        cuts, begin, left = [], 0, limit[row] - fewest[row] * PRICE * whole[row]
        for more in range(fewest[row] - 1, -1, -1):
            ends = np.arange(begin + SHORTEST, n + 1)
            phase = spread(begin, ends, row)
            plan = phase + rest[more][row, ends]
            chosen = int((plan <= max(left, plan.min())).argmax())
            left, begin = left - phase[chosen], int(ends[chosen])
            cuts.append(begin)
        plans.append(cuts)
    return plans


def _breaks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for _, alike in batch.groupby(batch["rates"].map(len)):
            for first in range(0, len(alike), TOGETHER):
                part = alike.iloc[first : first + TOGETHER]
                rates = np.stack(part["rates"].to_list()).astype(float)
                for repo_id, days, own, cuts in zip(part["repo_id"], part["days"], rates, best_cuts(rates)):
                    edges = [0, *cuts, len(own)]
                    means = [own[a:b].mean() for a, b in zip(edges, edges[1:])]
                    found += [(repo_id, days[c], means[i], means[i + 1]) for i, c in enumerate(cuts)]
        yield pd.DataFrame(found, columns=["repo_id", "day", "rate_before", "rate_after"])


def star_growth_breaks(snapshots: DataFrame) -> DataFrame:
    """One row per lasting change of a repository's star growth: its date and the mean daily growth before and after.

    A snapshot's rate is its growth divided by the days since the previous
    snapshot.  Snapshots without stars, or after one without, have no rate.
    A repository's array holds one rate per run date, however large the table.
    """
    previous = F.lag("snapshot_date").over(Window.partitionBy("repo_id").orderBy("snapshot_date"))
    rates = repo_daily_growth(snapshots).withColumn("rate", F.col("star_growth") / F.datediff("snapshot_date", previous))
    series = (
        rates.filter(F.col("rate").isNotNull())
        .groupBy("repo_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.unix_date("snapshot_date").alias("day"), "rate"))).alias("points"))
        .filter(F.size("points") >= 2 * SHORTEST)
        .select("repo_id", F.col("points.day").alias("days"), F.col("points.rate").alias("rates"))
    )
    found = series.mapInPandas(_breaks, "repo_id bigint, day int, rate_before double, rate_after double")
    return found.select("repo_id", F.date_from_unix_date("day").alias("break_date"), "rate_before", "rate_after")
