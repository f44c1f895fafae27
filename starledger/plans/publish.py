"""Publishing a run together with everything that follows from its tables.

The twelve analytical views can be stored as tables for dashboards.  A load
brings them up to date in its own publish, so readers always see views and
warehouse tables of the same run:

* two of them are the current-state tables that every load keeps anyway;
* eight follow from these, one row per repository or per repository and
  language, and are written anew;
* the two that cover the whole history only gain the rows of the run date.
  Past company totals change when a repository or a company becomes known that
  has facts already; then the names concerned are summed again.

Any other publish that changes warehouse tables writes all stored views anew.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import WAREHOUSE_TABLES
from ..sources.warehouse import STORED_VIEWS, Branch, Run, Warehouse
from . import views as V
from .changes import log_changes, log_started

CURRENT_TABLES = ("current_repo_metrics", "current_repo_languages")
HISTORY_VIEWS = ("repo_daily_growth", "company_total_stars")


def publish(run: Run, summary: dict | None = None, touched: DataFrame | None = None) -> None:
    """Commits a run that changed tables, with its stored views and logged changes; SQL views registered on the warehouse show it from then on.

    touched has the repo_id of every repository whose values the run may have changed, if that is known.
    """
    if run.wh.has_table("company_total_stars") and set(run.written) & set(WAREHOUSE_TABLES) and run.kind != "load":
        write_views(run, run.wh.with_run(run), list(STORED_VIEWS))
    if not is_branch(run.wh) and (run.withdrawn or set(run.written) & set(WAREHOUSE_TABLES)) and log_started(run.wh):
        log_changes(run, run.wh, run.wh.with_run(run), touched)
    run.commit(summary=summary)
    refresh_sql_views(run.wh)


def is_branch(wh: Warehouse) -> bool:
    return isinstance(wh, Branch)


def refresh_sql_views(wh: Warehouse) -> None:
    if V.views_registered(wh.spark, wh) and not is_branch(wh):
        V.register_views(wh)


def write_views(run: Run, state: Warehouse, names: list[str]) -> None:
    """Replaces the named stored views by what their queries give over state."""
    frames = V.build_views(state)
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(run.replace, name, frames[name]) for name in names]:
            done.result()


def store_views(wh: Warehouse) -> None:
    """Publishes the twelve views as tables, unless the warehouse stores them already."""
    if wh.has_table("company_total_stars"):
        return
    run = wh.begin("derive")
    frames = V.build_views(wh)
    for name in CURRENT_TABLES:
        if not wh.has_table(name):
            run.replace(name, frames[name])
    write_views(run, wh.with_run(run), list(STORED_VIEWS))
    run.commit()


def extend_views(run: Run) -> None:
    """Brings the stored views up to date with a load that has written its tables."""
    wh, after = run.wh, run.wh.with_run(run)
    fresh = run.rows("repo_snapshots")
    previous = wh.table("current_repo_metrics").select("repo_id", F.col("stars").alias("before"))
    growth = fresh.join(previous, "repo_id", "left").select("repo_id", "snapshot_date", "stars", (F.col("stars") - F.col("before")).alias("star_growth"))
    run.append("repo_daily_growth", growth)
    _extend_totals(run, after, fresh)
    write_views(run, after, [name for name in STORED_VIEWS if name not in HISTORY_VIEWS])


def _extend_totals(run: Run, after: Warehouse, fresh: DataFrame) -> None:
    wh = run.wh
    repos, companies = after.table("repos"), after.table("companies")
    known = wh.table("current_repo_metrics").select("repo_id", "snapshot_date")
    # Names whose past totals may change: of new repositories that have facts, of
    # repositories with facts whose company is new, and all with facts on this date already.
    late = run.rows("repos").join(known, F.col("id") == F.col("repo_id")).select("company_id")
    late = late.unionByName(run.rows("companies").join(wh.table("repos").select("company_id"), "company_id", "left_semi").select("company_id"))
    late = late.unionByName(repos.join(known.filter(F.col("snapshot_date") == F.lit(run.run_date)), F.col("id") == F.col("repo_id")).select("company_id"))
    names = companies.join(late.distinct(), "company_id", "left_semi").select("company_name").distinct()
    names = wh.spark.createDataFrame([], names.schema) if names.isEmpty() else names.checkpoint()
    if names.isEmpty():
        run.append("company_total_stars", V.company_total_stars(fresh, repos, companies))
        return
    same = lambda df: df.company_name.eqNullSafe(names.company_name)
    concerned = companies.join(names, same(companies), "left_semi")
    others = companies.join(names, same(companies), "left_anti")
    stored = wh.table("company_total_stars")
    parts = [
        stored.join(names, same(stored), "left_anti"),
        V.company_total_stars(fresh, repos, others),
        V.company_total_stars(after.table("repo_snapshots"), repos, concerned),
    ]
    run.replace("company_total_stars", reduce(DataFrame.unionByName, parts))


def stored_view_totals(wh: Warehouse) -> DataFrame:
    """Rows of each stored view and the sum of its last column, NULLs ignored."""
    parts = []
    for name in V.VIEW_NAMES:
        table = wh.table(name)
        parts.append(table.agg(F.lit(name).alias("view_name"), F.count(F.lit(1)).alias("row_count"), F.sum(table.columns[-1]).cast("bigint").alias("total")))
    return reduce(DataFrame.unionByName, parts)
