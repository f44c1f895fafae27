"""Warehouse upkeep: declaring tables, publishing views, rewriting facts, recovery drills.

Rewrites go through the same publish as the load: the new content is written
under a new run and replaces the old table only when the run commits, so
readers see the old table or the new one, never a mix.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import iso_to_ntz
from ..operators.keys import upsert
from ..operators.latest import last_values
from ..schemas import FACT_TABLES, WAREHOUSE_COLUMNS, WAREHOUSE_TABLES, warehouse_schema
from ..sources.landed import ARRIVAL_ORDER, repo_listing_scan
from ..sources.tables import path_exists
from ..sources.warehouse import Warehouse
from .batch import validate_records
from .load import LoadResult, load_run_date
from .publish import publish
from .views import VIEW_NAMES
from .views import register_views as views_register


def stored_columns(wh: Warehouse) -> DataFrame:
    """One row per column of the six warehouse tables as they read now, and whether it may be NULL."""
    rows = []
    for table in WAREHOUSE_TABLES:
        may_be_null = {name: nullable for name, _, nullable in WAREHOUSE_COLUMNS[table]}
        for i, (name, dtype) in enumerate(wh.table(table).dtypes):
            rows.append((table, name, dtype, may_be_null[name], i + 1))
    return wh.spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, nullable boolean, position int"
    )


def check_seed_schemas(wh: Warehouse) -> None:
    """Raises when the files that a warehouse starts from lack a declared column or hold another type."""
    for table in WAREHOUSE_TABLES:
        path = f"{wh.seed_dir}/{table}.parquet"
        if wh.seed_dir and path_exists(wh.spark, path):
            stored = dict(wh.spark.read.parquet(path).dtypes)
            wrong = [f"{c} {t.simpleString()}" for c, t, _ in WAREHOUSE_COLUMNS[table] if stored.get(c) != t.simpleString()]
            if wrong:
                raise ValueError(f"{path} does not hold {', '.join(wrong)}")


def bootstrap(wh: Warehouse) -> list[str]:
    """Creates every absent warehouse table empty; existing tables keep their rows.

    Tables that the warehouse starts from must have the declared columns.
    Returns the tables it created.  Running it again creates nothing.
    """
    check_seed_schemas(wh)
    absent = [t for t in WAREHOUSE_TABLES if not wh.has_table(t)]
    if absent:
        run = wh.begin("bootstrap")
        for t in absent:
            run.append(t, wh.spark.createDataFrame([], warehouse_schema(t)))
        publish(run)
    return absent


def register_views(spark: SparkSession, tables) -> list[str]:
    """Registers the twelve views by name over ``tables`` (see ``views.register_views``)."""
    return views_register(tables)


def view_row_counts(spark: SparkSession) -> DataFrame:
    """Rows of each registered view, counted through SQL by view name."""
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}")
        for name in VIEW_NAMES
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def dedupe_history_copies(wh: Warehouse) -> None:
    """Replaces both fact tables by their distinct rows in one published run."""
    run = wh.begin("rewrite")
    for t in FACT_TABLES:
        run.replace(t, wh.table(t).distinct())
    publish(run)


def partition_fact_tables(wh: Warehouse) -> DataFrame:
    """Rewrites both fact tables laid out by snapshot date, rows unchanged; returns rows per date."""
    run = wh.begin("rewrite")
    for t in FACT_TABLES:
        run.replace(t, wh.table(t))
    publish(run)
    repo = wh.table("repo_snapshots").groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("repo_rows"))
    lang = wh.table("language_snapshots").groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("language_rows"))
    both = repo.join(lang, "snapshot_date", "full_outer")
    return both.select(
        "snapshot_date",
        F.coalesce("repo_rows", F.lit(0)).cast("bigint").alias("repo_rows"),
        F.coalesce("language_rows", F.lit(0)).cast("bigint").alias("language_rows"),
    )


def refresh_dimensions(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Brings companies and repositories up to their newest landed records in one published run.

    Records without a name or full name do not count, and an owner keeps its
    name where no newer login landed.  Returns the repositories afterwards,
    with the names of their companies.
    """
    order = ["run_date", *ARRIVAL_ORDER]
    records = validate_records(repo_listing_scan(pages)).filter(
        "reject_reason IS NULL AND name IS NOT NULL AND full_name IS NOT NULL"
    )
    fields = ["name", "full_name", "language", "created_at", "updated_at"]
    repos = last_values(records, ["id"], order, ["owner_id", *fields]).withColumnRenamed("owner_id", "company_id")
    repos = repos.withColumns({c: iso_to_ntz(F.col(c)) for c in ["created_at", "updated_at"]})
    owners = last_values(records.filter("owner_login IS NOT NULL"), ["owner_id"], order, ["owner_login"])
    companies = owners.select(F.col("owner_id").alias("company_id"), F.col("owner_login").alias("company_name"))
    run = wh.begin("refresh")
    run.replace("repos", upsert(wh.table("repos"), repos, ["id"]))
    run.replace("companies", upsert(wh.table("companies"), companies, ["company_id"]))
    publish(run)
    return wh.table("repos").join(wh.table("companies"), "company_id", "left").select(
        "id", "company_id", "company_name", *fields
    )


def backfill_missed_dates(wh: Warehouse) -> DataFrame:
    """Adds the days without a snapshot between each repository's first and last one, in one published run.

    A new metric row repeats the nearest earlier values; a new language row the
    latest earlier bytes of each language the repository had.  Returns the
    metric rows added and how many language rows each brought.
    """
    def until_next(rows: DataFrame, keys: list[str]) -> DataFrame:
        following = F.lead("snapshot_date").over(Window.partitionBy(*keys).orderBy("snapshot_date"))
        return rows.distinct().withColumn("next_date", following)

    run = wh.begin("backfill")
    gaps = until_next(wh.table("repo_snapshots"), ["repo_id"]).filter("next_date > date_add(snapshot_date, 1)")
    days = F.expr("explode(sequence(date_add(snapshot_date, 1), date_sub(next_date, 1)))")
    run.append("repo_snapshots", gaps.select("repo_id", "stars", "forks", "open_issues", days.alias("snapshot_date")))
    added = run.rows("repo_snapshots")

    # Bytes followed by the next day's have no day to fill, which leaves few rows to join.
    open_days = until_next(wh.table("language_snapshots"), ["repo_id", "language_id"]).filter(
        "next_date IS NULL OR next_date > date_add(snapshot_date, 1)"
    )
    between = (F.col("a.snapshot_date") > F.col("l.snapshot_date")) & (
        F.col("l.next_date").isNull() | (F.col("a.snapshot_date") < F.col("l.next_date"))
    )
    filled = added.alias("a").join(open_days.alias("l"), (F.col("a.repo_id") == F.col("l.repo_id")) & between)
    run.append("language_snapshots", filled.select("a.repo_id", "a.snapshot_date", "l.language_id", "l.bytes"))
    per_day = run.rows("language_snapshots").groupBy("repo_id", "snapshot_date").agg(F.count(F.lit(1)).alias("n"))
    publish(run)
    return added.join(per_day, ["repo_id", "snapshot_date"], "left").select(
        *added.columns, F.coalesce("n", F.lit(0)).cast("bigint").alias("language_rows")
    )


def remove_account(wh: Warehouse, company_id: int) -> DataFrame:
    """Deletes one company, its repositories, their facts and its cursors in one published run.

    Cursors belong to it when their account name equals the company's, case
    ignored.  Returns the rows removed from and kept in each warehouse table.
    """
    own = F.col("company_id").eqNullSafe(F.lit(company_id))
    gone = wh.table("repos").filter(own).select(F.col("id").alias("repo_id"))
    names = wh.table("companies").filter(own).select(F.lower("company_name").alias("name"))
    state = wh.table("ingestion_state")
    left = {
        "companies": wh.table("companies").filter(~own),
        "repos": wh.table("repos").filter(~own),
        "ingestion_state": state.join(names, F.lower(state.source) == names.name, "left_anti"),
    }
    # The kept current tables feed the next load's carried rows.
    for t in [*FACT_TABLES, "current_repo_metrics", "current_repo_languages"]:
        if wh.has_table(t):
            left[t] = wh.table(t).join(gone, "repo_id", "left_anti")
    before = {t: wh.table(t).count() for t in WAREHOUSE_TABLES}
    run = wh.begin("removal")
    for t, rows in left.items():
        run.replace(t, rows)
    publish(run)
    kept = {t: wh.table(t).count() for t in WAREHOUSE_TABLES}
    return wh.spark.createDataFrame(
        [(t, before[t] - kept[t], kept[t]) for t in WAREHOUSE_TABLES], "table_name string, removed bigint, kept bigint"
    )


def fingerprint(wh: Warehouse) -> dict[str, tuple]:
    """Row count and an order-independent hash sum of every committed warehouse table."""
    out = {}
    for t in WAREHOUSE_TABLES:
        df = wh.table(t)
        row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        out[t] = (row[0], row[1])
    return out


class Interrupted(RuntimeError):
    """Raised on purpose to stop a load between two table writes."""


def interrupt_after(n_tables: int) -> Callable[[str], None]:
    written: list[str] = []

    def hook(table: str) -> None:
        written.append(table)
        if len(written) >= n_tables:
            raise Interrupted(f"stopped after writing {', '.join(written)}")

    return hook


def recovery_drill(
    wh: Warehouse, pages: DataFrame, payloads: DataFrame, accounts: DataFrame, run_date, stop_after: int = 3
) -> LoadResult:
    """Stops a load after ``stop_after`` table writes, proves readers still see the
    old state, then reruns the load to completion.

    Raises when the interrupted attempt is visible in any table.
    """
    before = fingerprint(wh)
    try:
        load_run_date(
            wh, pages, payloads, accounts, run_date, on_written=interrupt_after(stop_after), parallel=False
        )
    except Interrupted:
        pass
    wh.refresh()
    after = fingerprint(wh)
    if after != before:
        changed = [t for t in before if before[t] != after[t]]
        raise AssertionError(f"an interrupted load is visible in {changed}")
    return load_run_date(wh, pages, payloads, accounts, run_date)


def read_audit(wh: Warehouse) -> DataFrame:
    """Per table: rows a committed read returns, and rows on disk from attempts that never committed.

    Uncommitted rows exist after an interrupted load; the committed read never
    returns them.
    """
    committed_ids = [r.run_id for r in wh.runs()]
    parts = []
    for t in WAREHOUSE_TABLES:
        parts.append(wh.table(t).select(F.lit(t).alias("table_name"), F.lit(1).alias("c"), F.lit(0).alias("u")))
        on_disk = f"{wh.root}/tables/{t}"
        if path_exists(wh.spark, on_disk):
            files = wh.spark.read.schema(warehouse_schema(t).add("run_id", T.LongType())).parquet(on_disk)
            pending = files.filter(~F.col("run_id").isin(committed_ids)) if committed_ids else files
            parts.append(pending.select(F.lit(t).alias("table_name"), F.lit(0).alias("c"), F.lit(1).alias("u")))
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    return rows.groupBy("table_name").agg(
        F.sum("c").cast("bigint").alias("committed_rows"), F.sum("u").cast("bigint").alias("uncommitted_rows")
    )


# -- the same queries in plain SQL ----------------------------------------------------

DEDUPE_HISTORY_COPIES_SQL = "SELECT DISTINCT * FROM repo_snapshots"

PARTITION_FACT_TABLES_SQL = """
WITH r AS (SELECT snapshot_date, COUNT(*) AS n FROM repo_snapshots GROUP BY 1),
l AS (SELECT snapshot_date, COUNT(*) AS n FROM language_snapshots GROUP BY 1)
SELECT COALESCE(r.snapshot_date, l.snapshot_date) AS snapshot_date,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS repo_rows, CAST(COALESCE(l.n, 0) AS BIGINT) AS language_rows
FROM r FULL OUTER JOIN l ON r.snapshot_date = l.snapshot_date
"""

WAREHOUSE_BOOTSTRAP_SQL = """
SELECT table_name, column_name, data_type, nullable, position FROM (VALUES
""" + ",\n".join(
    f"  ('{t}', '{name}', '{dtype.simpleString()}', {str(nullable).lower()}, {i + 1})"
    for t, cols in WAREHOUSE_COLUMNS.items()
    for i, (name, dtype, nullable) in enumerate(cols)
) + """
) AS declared(table_name, column_name, data_type, nullable, position)
"""
