"""Putting a warehouse right after bad input: withdrawn runs, reloaded dates, pages fetched again.

Each correction is one publish.  Readers see the warehouse as it was until it
commits, and all tables corrected from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import upsert
from ..schemas import UNIQUE_KEYS, WAREHOUSE_TABLES
from ..sources.warehouse import Warehouse
from .changes import log_changes, log_started
from .load import LoadResult, load_run_date
from .publish import publish, refresh_sql_views, store_views


def _effect_of_undo(wh: Warehouse, run, table: str) -> DataFrame:
    """One row: distinct rows of a table before and after a run is taken back, and rows that get another value back."""
    earlier = wh.before(run.run_id).table(table)
    columns, keys = earlier.columns, UNIQUE_KEYS[table][0]
    if table in (run.replaced or []):
        now = wh.table(table)
    else:  # the run only added rows, so the earlier ones are part of today's and need no second scan
        now = wh.run_rows(table, run.run_id)
    tagged = now.withColumn("now", F.lit(1)).withColumn("earlier", F.lit(0)).unionByName(earlier.withColumn("now", F.lit(0)).withColumn("earlier", F.lit(1)))
    rows = tagged.groupBy(*columns).agg(F.max("now").alias("now"), F.max("earlier").alias("earlier"))
    if table not in (run.replaced or []):
        return rows.select(F.lit(table).alias("table_name"), F.lit(1).alias("now"), "earlier", F.lit(0).alias("restored"))
    back = F.sum(F.when(F.col("now") == 0, 1).otherwise(0))
    per_key = rows.groupBy(*keys).agg(F.sum("now").alias("now"), F.sum("earlier").alias("earlier"), back.alias("back"))
    return per_key.select(F.lit(table).alias("table_name"), "now", "earlier", F.when(F.col("now") > 0, F.col("back")).otherwise(0).alias("restored"))


def undo_last_run(wh: Warehouse) -> DataFrame:
    """Takes the latest run that changed warehouse tables back out, cursors and added dimension rows included.

    The tables become what they were just before that run, and its run date can
    be loaded again.  Returns per table the distinct rows before and after, and
    the rows that got another value back.
    """
    changes = [r for r in wh.runs() if r.published and set(r.written or []) & set(WAREHOUSE_TABLES)]
    if not changes:
        raise ValueError("the warehouse has no run to take back")
    last = changes[-1]
    effects = [_effect_of_undo(wh, last, t) for t in WAREHOUSE_TABLES]
    counts = effects[0]
    for effect in effects[1:]:
        counts = counts.unionByName(effect)
    total = lambda c: F.sum(c).cast("bigint")
    found = {r.table_name: r for r in counts.groupBy("table_name").agg(total("now").alias("now"), total("earlier").alias("earlier"), total("restored").alias("restored")).collect()}
    run = wh.begin("undo")
    # Tables derived since then rest on the run's rows.
    run.withdraw([last.run_id, *(r.run_id for r in wh.runs() if r.run_id > last.run_id and r.kind == "derive")])
    publish(run)
    rows = [(t, found[t].now, found[t].earlier, found[t].restored) if t in found else (t, 0, 0, 0) for t in WAREHOUSE_TABLES]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_restored bigint")


def failed_dates(wh: Warehouse) -> list:
    """Run dates whose load failed its gate and was not repeated with success, ascending."""
    return sorted(wh.attempted_dates() - wh.published_dates())


def reload_failed_dates(wh: Warehouse, pages: DataFrame, payloads: DataFrame, accounts: DataFrame) -> list[LoadResult]:
    """Loads the run dates that failed their gate from their usable pages and records, and corrects all later ones.

    Later dates had carried older values forward and used older cursors, so
    they are loaded again, on a branch that starts just before the first failed
    date.  Its publish replaces all loads since then at once.  Languages keep
    the ids they were given.  Unusable pages and records go to the quarantine
    with their reason.  Without a failed date nothing changes.
    """
    failed = failed_dates(wh)
    if not failed:
        return []
    first = min(r.run_id for r in wh.runs() if r.kind == "load" and r.run_date == failed[0])
    since = [r for r in wh.runs() if r.run_id >= first]
    if others := {r.kind for r in since if set(r.written or []) & set(WAREHOUSE_TABLES)} - {"load"}:
        raise ValueError(f"runs of another kind ({', '.join(sorted(others))}) have built on the dates to correct")
    branch = wh.before(first)
    known = branch.begin("reload")
    known.replace("languages", wh.table("languages"))
    known.commit()
    results = [
        load_run_date(branch, pages, payloads, accounts, day, usable_only=day in failed)
        for day in sorted({r.run_date for r in since if r.kind == "load"})
    ]
    if wh.has_table("company_total_stars"):
        store_views(branch)
    if log_started(wh):  # readers of the log saw the dates as first loaded
        run = branch.begin("log")
        log_changes(run, wh, branch)
        run.commit()
    branch.publish(withdrawn=[r.run_id for r in since if r.kind in ("load", "derive")])
    refresh_sql_views(wh)
    return results


def lost_pages(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Manifest rows whose page never landed with the body that its source sent."""
    keys = ["run_date", "account", "page", "body_sha256"]
    landed = pages.select("run_date", "account", "page", F.sha2("body", 256).alias("body_sha256"))
    return manifest.join(landed, keys, "left_anti")


def recover_lost_pages(wh: Warehouse, manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Sets the cursors of accounts with lost pages back to where they stood before the first loss.

    The next run then fetches everything updated since.  Returns one row per
    account: its first run date with a loss, its lost pages and their records,
    and the cursor it has now (NULL: a full listing).
    """
    lost = lost_pages(manifest, pages).groupBy("account").agg(
        F.min("run_date").alias("first_lost"), F.count(F.lit(1)).alias("lost_pages"), F.sum("records").cast("bigint").alias("lost_records")
    )
    versions = [0, *(r.run_id for r in wh.runs() if r.published and "ingestion_state" in (r.replaced or []))]
    loads = [r for r in wh.runs() if r.kind == "load"]
    # The cursors in force when each date was first loaded: one row per run date.
    in_force = {}
    for run in loads:
        in_force.setdefault(run.run_date, max(v for v in versions if v < run.run_id))
    dates = wh.spark.createDataFrame(list(in_force.items()), "first_lost date, run_id bigint")
    state = wh.history("ingestion_state").select("run_id", F.col("source").alias("account"), F.col("last_run").alias("since"))
    asked = lost.join(dates, "first_lost", "left").fillna({"run_id": versions[-1]})
    found = asked.join(state, ["run_id", "account"], "left").select("account", "first_lost", "lost_pages", "lost_records", "since").checkpoint()
    run = wh.begin("recovery")
    set_back = found.select(F.col("account").alias("source"), F.col("since").alias("last_run"))
    run.replace("ingestion_state", upsert(wh.table("ingestion_state"), set_back, ["source"]))
    publish(run)
    return found
