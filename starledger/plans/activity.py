"""How many different repositories of a company changed within any period.

One small sketch per company name and day is stored.  Sketches of several days
merge without counting a repository twice, so every period is answered from
them and the history is read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .views import METRICS, repo_dimension

#: Sketches have 2 ** PRECISION cells: a standard error of 0.8 %, and near exact counts of a few thousand repositories.
PRECISION = 14


def daily_activity(snapshots: DataFrame, repos: DataFrame, companies: DataFrame) -> DataFrame:
    """(company_name, snapshot_date, active): a sketch of the repositories whose metrics differ from their previous snapshot.

    A repeated row equals the one before it, so it adds nothing.  A large
    company's repositories are combined on the map side.
    """
    previous = Window.partitionBy("repo_id").orderBy("snapshot_date")
    same = F.lag("snapshot_date").over(previous).isNull()
    unchanged = F.lit(True)
    for metric in METRICS:
        unchanged = unchanged & F.col(metric).eqNullSafe(F.lag(metric).over(previous))
    rows = snapshots.select("repo_id", "snapshot_date", (~(same | unchanged)).alias("changed"))
    return (
        rows.join(repo_dimension(repos, companies), "repo_id")
        .groupBy("company_name", "snapshot_date")
        .agg(F.hll_sketch_agg(F.when(F.col("changed"), F.col("repo_id")), PRECISION).alias("active"))
    )


def store_activity(wh: Warehouse) -> None:
    """Publishes the daily sketches of the whole history."""
    run = wh.begin("derive")
    run.replace("daily_activity", daily_activity(wh.table("repo_snapshots"), wh.table("repos"), wh.table("companies")))
    run.commit()


def active_repositories(sketches: DataFrame, periods: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Per company name, day and period: repositories that changed within so many days up to that day."""
    day = Window.partitionBy("company_name").orderBy(F.unix_date("snapshot_date"))
    count = lambda n: F.hll_sketch_estimate(F.hll_union_agg("active").over(day.rangeBetween(1 - n, 0)))
    counts = F.array(*[F.struct(F.lit(n).alias("days"), count(n).alias("active_repos")) for n in periods])
    return sketches.select("company_name", "snapshot_date", counts.alias("counts")).select("company_name", "snapshot_date", F.inline("counts"))


def active_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per company name: repositories that changed from one day to another, both included."""
    days = sketches.filter(F.col("snapshot_date").between(F.lit(first), F.lit(last)))
    return days.groupBy("company_name").agg(F.hll_sketch_estimate(F.hll_union_agg("active")).alias("active_repos"))
