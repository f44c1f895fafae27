"""The daily load: one landed run date into the warehouse, published atomically.

For run date D the load

1. checks the gate: no malformed page and no batch record missing a required
   field.  A failed date publishes nothing but its quarantined input and a
   summary row, so tables and cursors stay as they were;
2. saves the run's intermediates (the batch, its metrics, its languages and
   their new ids), so every later write reads the same rows and a lost executor
   recomputes from saved data.  Rows carried forward are read from the kept
   current-state tables where they are written;
3. appends new companies, repositories, languages and both fact tables
   (skipping stored keys), replaces the cursors and the two kept current-state
   tables, appends the quarantine and the warnings, and brings the stored views
   up to date where the warehouse has them;
4. commits: one row in ``runs`` makes all of it visible at once.

Repeating a published date adds nothing and changes no table.  Carry-forward
reads the kept current-state tables (one row per repository, or per
repository and language) instead of the whole history.  The first run on a
seeded warehouse derives them from the history and publishes them beforehand.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources.warehouse import Run, Warehouse
from .batch import LOW_VOLUME_ROWS, RunBatch
from .publish import extend_views, publish
from .views import current_repo_languages, current_repo_metrics, register_views


@dataclass
class LoadResult:
    run_date: dt.date
    run_id: int
    published: bool
    summary: dict
    seconds: float


def make_batch(
    wh: Warehouse, pages: DataFrame, payloads: DataFrame, accounts: DataFrame, run_date, usable_only: bool = False
) -> RunBatch:
    """The batch of ``run_date`` against the warehouse's committed state."""
    current_metrics = wh.table("current_repo_metrics") if wh.has_table("current_repo_metrics") else None
    current_languages = wh.table("current_repo_languages") if wh.has_table("current_repo_languages") else None
    return RunBatch(wh, pages, payloads, accounts, run_date, current_metrics, current_languages, usable_only)


def count_rows(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several DataFrames in one job: one tagged branch each, one small aggregate."""
    tagged = [df.select(F.lit(name).alias("name")) for name, df in frames.items()]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    found = {r["name"]: r["n"] for r in union.groupBy("name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: int(found.get(name, 0)) for name in frames}


def warnings_by_kind(run: Run) -> dict[str, DataFrame]:
    """The warnings that a run has written, under the names of their counts in its summary."""
    kinds = {"empty_accounts": "empty_account", "rejected_records": "rejected_record", "missing_languages": "missing_languages"}
    rows = run.rows("warnings")
    return {name: rows.filter(F.col("kind") == kind) for name, kind in kinds.items()}


def concurrently(steps, parallel: bool = True) -> list:
    """Runs independent steps as concurrent Spark jobs (or in order); returns their
    results in order and re-raises the first failure after all have finished."""
    if not parallel:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    failed = [e for e in errors if e is not None]
    if failed:
        raise failed[0]
    return [f.result() for f in futures]


def write_all(writes, parallel: bool = True) -> None:
    """Runs ``(method, table, frame)`` writes, concurrently when ``parallel``."""
    concurrently([lambda m=m, t=t, f=f: m(t, f) for m, t, f in writes], parallel)


def load_run_date(
    wh: Warehouse,
    pages: DataFrame,
    payloads: DataFrame,
    accounts: DataFrame,
    run_date,
    on_written: Callable[[str], None] | None = None,
    refresh_views: bool | None = None,
    parallel: bool = True,
    usable_only: bool = False,
) -> LoadResult:
    """Loads one landed run date and publishes it, or records why it could not.

    After a publish the twelve SQL views are registered again over the new
    tables when ``refresh_views`` is true, or, by default, when the session
    shows the views of this warehouse.  With ``usable_only`` unusable pages and
    records are quarantined and the rest of the date is loaded.
    """
    spark = wh.spark
    checkpoint_dir(spark)
    keep_current_tables(wh)
    batch = make_batch(wh, pages, payloads, accounts, run_date, usable_only)
    run = wh.begin("load", batch.run_date, on_written)
    newest = batch.current_metrics.agg(F.max("snapshot_date")).first()[0]
    if newest is not None and batch.run_date < newest:
        raise ValueError(f"run date {batch.run_date} is earlier than the newest stored date {newest}")

    def freeze_batch() -> None:
        batch.freeze("records")  # the pages are parsed once, for the batch, its checks and its warnings
        batch.freeze("changed")

    def freeze_languages() -> None:
        batch.freeze("explode_languages")
        batch.freeze("insert_languages")
        batch.freeze("resolve_language_ids")

    concurrently([freeze_batch, lambda: batch.freeze("bad_pages")], parallel)
    # Independent once the batch is frozen: the gate, the language rows with new
    # ids and the fetched metrics.  New ids are computed even if the gate fails;
    # they are then neither counted nor written.
    gate, _, _ = concurrently(
        [
            lambda: batch.gate().first(),
            freeze_languages,
            lambda: batch.freeze("fresh_repo_snapshots"),
        ],
        parallel,
    )
    counted = {
        "accounts": batch.accounts,
        "changed_repos": batch.changed_repo_ids,
        "languages_seen": batch.distinct_languages,
        "metric_rows": batch.hybrid_repo_snapshot,
        "language_rows": batch.hybrid_language_snapshot,
    }
    if gate.passed:
        counted["new_languages"] = batch.insert_languages
    summary = count_rows(counted)
    if not gate.passed:
        summary.update(new_languages=0, metric_rows_added=0, language_rows_added=0)
        run.append("quarantine", batch.quarantine)
        run.append("warnings", batch.warnings)
        summary.update(count_rows(warnings_by_kind(run)))
        run.commit(published=False, summary=summary)
        return LoadResult(batch.run_date, run.run_id, False, summary, run.seconds())

    # The table writes are independent once their inputs are frozen, so they
    # run as concurrent Spark jobs; the run still commits only after all of them.
    writes = [
        (run.append, "companies", batch.insert_companies),
        (run.append, "repos", batch.insert_repos),
        (run.append, "language_snapshots", batch.insert_language_snapshots),
        (run.append, "repo_snapshots", batch.insert_repo_snapshots),
        (run.replace, "ingestion_state", batch.new_cursors),
        (run.replace, "current_repo_metrics", batch.next_current_metrics),
        (run.replace, "current_repo_languages", batch.next_current_languages),
        (run.append, "quarantine", batch.quarantine),
        (run.append, "warnings", batch.warnings),
    ]
    if summary["new_languages"]:
        writes.insert(2, (run.append, "languages", batch.insert_languages))
    write_all(writes, parallel)
    summary.update(
        count_rows(
            {"metric_rows_added": run.rows("repo_snapshots"), "language_rows_added": run.rows("language_snapshots")}
            | warnings_by_kind(run)
        )
    )
    if wh.has_table("company_total_stars"):
        extend_views(run)
    publish(run, summary, batch.changed_repo_ids if batch.date_is_new else None)
    if refresh_views:
        register_views(wh)
    return LoadResult(batch.run_date, run.run_id, True, summary, run.seconds())


def keep_current_tables(wh: Warehouse) -> None:
    """Publishes the kept current-state tables from the history, unless the warehouse has them."""
    if not wh.has_table("current_repo_metrics"):
        run = wh.begin("derive")
        concurrently(
            [
                lambda: run.replace("current_repo_metrics", current_repo_metrics(wh.table("repo_snapshots"))),
                lambda: run.replace("current_repo_languages", current_repo_languages(wh.table("language_snapshots"))),
            ]
        )
        run.commit()


def pending_run_dates(wh: Warehouse, pages: DataFrame) -> list[dt.date]:
    """Landed run dates not loaded yet and not earlier than the newest stored date, ascending."""
    done = wh.attempted_dates()
    newest = None
    if wh.has_table("current_repo_metrics"):
        newest = wh.table("current_repo_metrics").agg(F.max("snapshot_date")).first()[0]
    else:
        newest = wh.table("repo_snapshots").agg(F.max("snapshot_date")).first()[0]
    dates = [r[0] for r in pages.select("run_date").distinct().orderBy("run_date").collect()]
    return [d for d in dates if d not in done and (newest is None or d > newest)]


def replay(
    wh: Warehouse,
    pages: DataFrame,
    payloads: DataFrame,
    accounts: DataFrame,
    run_dates=None,
    refresh_views: bool | None = None,
) -> list[LoadResult]:
    """Loads every pending landed run date in ascending order; each sees the runs before it."""
    dates = run_dates if run_dates is not None else pending_run_dates(wh, pages)
    return [load_run_date(wh, pages, payloads, accounts, d, refresh_views=refresh_views) for d in sorted(dates)]


def summary_frame(wh: Warehouse) -> DataFrame:
    """One row per attempted load: its date, whether it published and its counts."""
    runs = wh.runs_frame().filter(F.col("kind") == "load")
    return runs.select(
        "run_date",
        "published",
        *[F.col(c) for c in ["accounts", "changed_repos", "metric_rows", "language_rows", "languages_seen",
                              "new_languages", "metric_rows_added", "language_rows_added"]],
    )


def monitor_frame(wh: Warehouse) -> DataFrame:
    """One row per attempted load: outcome, number of warnings of each kind, start and duration."""
    runs = wh.runs_frame().filter(F.col("kind") == "load")
    return runs.select(
        "run_date",
        "published",
        "empty_accounts",
        "rejected_records",
        "missing_languages",
        "metric_rows",
        (F.col("metric_rows") < LOW_VOLUME_ROWS).alias("low_volume"),
        "started_at",
        (F.col("committed_at").cast("double") - F.col("started_at").cast("double")).alias("duration_seconds"),
    )
