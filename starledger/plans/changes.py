"""A log of what every publish changed per repository.

Dashboards and services keep their copies current from it without reading the
warehouse again.  The changes are written in the publish that makes them, so
readers see both or neither.  The log keeps the rows of withdrawn runs: the
publish that withdraws them adds the rows that take them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Run, Warehouse
from .views import METRICS, current_repo_languages, current_repo_metrics

LOG = "repo_changes"


def start_log(wh: Warehouse) -> None:
    """From now on every publish of the warehouse logs its changes; the present state gives no rows."""
    if not log_started(wh):
        run = wh.begin("log")
        run.append(LOG, wh.table(LOG))
        run.commit()


def log_started(wh: Warehouse) -> bool:
    return any(LOG in (r.written or []) for r in wh.committed())


def _metrics(state: Warehouse) -> DataFrame:
    kept = state.has_table("current_repo_metrics")
    rows = state.table("current_repo_metrics") if kept else current_repo_metrics(state.table("repo_snapshots"))
    return rows.select("repo_id", *METRICS)


def _languages(state: Warehouse) -> DataFrame:
    kept = state.has_table("current_repo_languages")
    rows = state.table("current_repo_languages") if kept else current_repo_languages(state.table("language_snapshots"))
    return rows.select("repo_id", "language_id", "bytes")


def _differing(before: DataFrame, after: DataFrame) -> DataFrame:
    """(repo_id) of rows that only one side has; NULL equals NULL."""
    sides = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    return sides.groupBy(*before.columns).agg(F.sum("side").alias("side")).filter("side != 0").select("repo_id")


def state_changes(before: Warehouse, after: Warehouse, touched: DataFrame | None = None) -> DataFrame:
    """One row per repository with metrics whose metrics or languages differ between two states, with its new ones.

    Values are compared row by row; only repositories that differ get their map
    of languages built.  With touched, only its repositories (repo_id) are compared.
    """
    kept = lambda rows: rows if touched is None else rows.join(touched, "repo_id", "left_semi")
    was, now = kept(_metrics(before)), kept(_metrics(after))
    languages = kept(_languages(after))
    differing = _differing(was, now).unionByName(_differing(kept(_languages(before)), languages)).distinct()
    maps = (
        languages.join(differing, "repo_id", "left_semi")
        .groupBy("repo_id")
        .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("language_id", "bytes")))).alias("languages"))
    )
    rows = (
        differing.join(was.select("repo_id", F.lit(True).alias("was")), "repo_id", "left")
        .join(now.withColumn("now", F.lit(True)), "repo_id", "left")
        .join(maps, "repo_id", "left")
        .filter("was OR now")
    )
    change = F.when(F.col("now").isNull(), "removed").when(F.col("was").isNull(), "added").otherwise("changed")
    return rows.select("repo_id", change.alias("change"), *METRICS, F.when(F.col("now"), F.col("languages")).alias("languages"))


def log_changes(run: Run, before: Warehouse, after: Warehouse, touched: DataFrame | None = None) -> None:
    """Writes to the log, in the given run, how the state after differs from the state before."""
    run.append(LOG, state_changes(before, after, touched))


def change_log(wh: Warehouse) -> DataFrame:
    """Every logged change, with the publishes since the log was started numbered from 1."""
    runs = [r.run_id for r in wh.committed() if LOG in (r.written or [])]
    numbers = wh.spark.createDataFrame([(run_id, n) for n, run_id in enumerate(runs)], "run_id bigint, publish_no int")
    return wh.all_rows(LOG).join(numbers, "run_id").select("publish_no", *wh.table(LOG).columns)
