"""The stored warehouse: committed runs over Parquet, published all at once.

Layout under ``root``::

    tables/<table>/run_id=<id>/[snapshot_date=<date>/]part-*.parquet
    runs/part-*.parquet            (one small file per committed run)

Every write of a run goes into that run's own ``run_id`` partition, and the run
becomes visible only when its row is appended to ``runs``, after all of its
table writes.  Readers first read ``runs`` (a few rows per day), then read each
table filtered to the committed ``run_id`` values, which prunes partitions at
planning time.  Rows of an attempt that never committed are never read, so a
run is seen whole or not at all; a rerun takes a new ``run_id``.

A run either appends rows to a table or replaces it (writes the table's whole
new content).  A table's visible rows are those of its latest replacing run
(or of the seed folder when none replaced it) plus the appends of later
committed runs.  The warehouse may start from a seed folder of
``<table>.parquet`` files, which it only ever reads.

No publish deletes anything, so earlier states stay readable (``before``).  A
run may withdraw earlier runs: from its commit on they count as never
committed, in all tables at once.  Several runs can be prepared on a ``Branch``,
where each sees the ones before it, and published together.

This assumes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FACT_TABLES, WAREHOUSE_COLUMNS, warehouse_schema
from .tables import path_exists

# Derived tables the load keeps next to the six warehouse tables.
EXTRA_TABLES: dict[str, T.StructType] = {
    "current_repo_metrics": warehouse_schema("repo_snapshots"),
    "current_repo_languages": T.StructType(
        [
            T.StructField("repo_id", T.LongType()),
            T.StructField("language_id", T.LongType()),
            T.StructField("bytes", T.LongType()),
        ]
    ),
    "quarantine": T.StructType(
        [
            T.StructField("run_date", T.DateType()),
            T.StructField("account", T.StringType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("reason", T.StringType()),
        ]
    ),
    "warnings": T.StructType(
        [
            T.StructField("run_date", T.DateType()),
            T.StructField("kind", T.StringType()),
            T.StructField("account", T.StringType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("repo_id", T.LongType()),
        ]
    ),
}

# The analytical views that a warehouse may store as tables, apart from the two kept above.
STORED_VIEWS = {
    "repo_daily_growth": "repo_id bigint, snapshot_date date, stars bigint, star_growth bigint",
    "company_total_stars": "company_name string, snapshot_date date, total_stars bigint",
    "top_languages": "language_name string, total_bytes bigint",
    "top_repos_per_company": "company_name string, repo_name string, stars bigint",
    "language_popularity_by_company": "company_name string, language_name string, total_bytes bigint",
    "company_top_forked_repos": "company_name string, repo_name string, forks bigint",
    "most_open_issues_repos": "company_name string, repo_name string, open_issues int",
    "company_largest_repos": "company_name string, repo_name string, total_bytes bigint",
    "repo_activity_score": "company_name string, repo_name string, activity_score bigint",
    "company_language_diversity": "company_name string, language_count bigint",
}
# The history as periods of equal values, and the daily sketches of active repositories.
_PERIOD = "valid_from date, valid_to date, run_dates bigint"
DERIVED_TABLES = {
    "repo_periods": f"repo_id bigint, stars bigint, forks bigint, open_issues int, {_PERIOD}",
    "language_periods": f"repo_id bigint, language_id bigint, bytes bigint, {_PERIOD}",
    "period_dates": "table_name string, snapshot_date date",
    "daily_activity": "company_name string, snapshot_date date, active binary",
    "repo_changes": "repo_id bigint, change string, stars bigint, forks bigint, open_issues int, languages map<bigint;bigint>",
}
_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "date": T.DateType(), "binary": T.BinaryType(), "map<bigint;bigint>": T.MapType(T.LongType(), T.LongType())}
EXTRA_TABLES |= {
    name: T.StructType([T.StructField(c, _TYPES[t]) for c, t in (column.split() for column in columns.split(", "))])
    for name, columns in (STORED_VIEWS | DERIVED_TABLES).items()
}

# Tables whose rows are kept even for runs that failed their checks.
KEPT_ON_FAILURE = ("quarantine", "warnings")

SUMMARY_FIELDS = [
    "accounts",
    "changed_repos",
    "metric_rows",
    "language_rows",
    "languages_seen",
    "new_languages",
    "metric_rows_added",
    "language_rows_added",
    "empty_accounts",
    "rejected_records",
    "missing_languages",
]

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("published", T.BooleanType()),
        T.StructField("replaced", T.ArrayType(T.StringType())),
        T.StructField("written", T.ArrayType(T.StringType())),
        *[T.StructField(f, T.LongType()) for f in SUMMARY_FIELDS],
        T.StructField("started_at", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("withdrawn", T.ArrayType(T.LongType())),
    ]
)
RunRow = Row(*RUNS_SCHEMA.fieldNames())


def in_effect(runs: list) -> list:
    """The runs that no later run in effect withdraws, oldest first."""
    kept, gone = [], set()
    for run in sorted(runs, key=lambda r: r.run_id, reverse=True):
        if run.run_id not in gone:
            kept.append(run)
            gone.update(run.withdrawn or [])
    return kept[::-1]


def table_schema(name: str) -> T.StructType:
    if name in WAREHOUSE_COLUMNS:
        return warehouse_schema(name)
    return EXTRA_TABLES[name]


class Warehouse:
    """Reads the committed state of a warehouse and publishes new runs."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir.rstrip("/") if seed_dir else None
        self._runs: list | None = None

    # -- committed state ------------------------------------------------------------

    def refresh(self) -> None:
        """Forgets the cached run list so the next read sees newly committed runs."""
        self._runs = None

    def committed(self) -> list:
        """Rows of all committed runs, withdrawn ones included, oldest first (small: one row per run)."""
        if self._runs is None:
            path = f"{self.root}/runs"
            stored = self.spark.read.schema(RUNS_SCHEMA).parquet(path).collect() if path_exists(self.spark, path) else []
            self._runs = sorted(stored, key=lambda r: r.run_id)
        return self._runs

    def runs(self) -> list:
        """Rows of the committed runs in effect, oldest first."""
        return in_effect(self.committed())

    def record(self, runs: list) -> None:
        """Commits runs: all of them become visible at once, as their rows land in one file."""
        df = self.spark.createDataFrame(runs, RUNS_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        self.refresh()

    def before(self, run_id: int) -> "Branch":
        """The warehouse as it was just before a run committed."""
        return Branch(self, [r for r in self.runs() if r.run_id < run_id])

    def with_run(self, run: "Run") -> "Branch":
        """The warehouse as it will be once a run has committed what it has written so far."""
        return Branch(self, [*self.runs(), run.row()])

    def runs_frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.runs(), RUNS_SCHEMA)

    def published_dates(self) -> set:
        return {r.run_date for r in self.runs() if r.kind == "load" and r.published}

    def attempted_dates(self) -> set:
        return {r.run_date for r in self.runs() if r.kind == "load"}

    def _visible(self, table: str) -> tuple[bool, list[int]]:
        published = [r for r in self.runs() if r.published or table in KEPT_ON_FAILURE]
        start, use_seed = 0, True
        for r in published:
            if table in (r.replaced or []):
                start, use_seed = r.run_id, False
        ids = [r.run_id for r in published if r.run_id >= start and table in (r.written or [])]
        return use_seed, ids

    def has_table(self, table: str) -> bool:
        use_seed, ids = self._visible(table)
        return bool(ids) or (use_seed and self._seed_exists(table))

    def _seed_exists(self, table: str) -> bool:
        return self.seed_dir is not None and path_exists(self.spark, f"{self.seed_dir}/{table}.parquet")

    def table(self, table: str) -> DataFrame:
        """The committed rows of ``table`` with its declared schema."""
        schema = table_schema(table)
        cols = schema.fieldNames()
        use_seed, ids = self._visible(table)
        parts: list[DataFrame] = []
        if use_seed and self._seed_exists(table):
            parts.append(self.spark.read.schema(schema).parquet(f"{self.seed_dir}/{table}.parquet").select(*cols))
        if ids and path_exists(self.spark, f"{self.root}/tables/{table}"):
            with_run = T.StructType(schema.fields + [T.StructField("run_id", T.LongType())])
            stored = self.spark.read.schema(with_run).parquet(f"{self.root}/tables/{table}")
            parts.append(stored.filter(F.col("run_id").isin(ids)).select(*cols))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run_rows(self, table: str, run_id: int) -> DataFrame:
        """The rows one committed run wrote to ``table``."""
        schema = table_schema(table)
        if run_id not in self._visible(table)[1] or not path_exists(self.spark, f"{self.root}/tables/{table}"):
            return self.spark.createDataFrame([], schema)
        with_run = T.StructType(schema.fields + [T.StructField("run_id", T.LongType())])
        stored = self.spark.read.schema(with_run).parquet(f"{self.root}/tables/{table}")
        return stored.filter(F.col("run_id") == F.lit(run_id)).select(*schema.fieldNames())

    def all_rows(self, table: str) -> DataFrame:
        """Everything that committed runs ever appended to ``table``, withdrawn ones included, with their run_id."""
        schema = T.StructType(table_schema(table).fields + [T.StructField("run_id", T.LongType())])
        ids = [r.run_id for r in self.committed() if r.published and table in (r.written or [])]
        if not ids or not path_exists(self.spark, f"{self.root}/tables/{table}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/tables/{table}").filter(F.col("run_id").isin(ids))

    # -- publishing -------------------------------------------------------------------

    def history(self, table: str) -> DataFrame:
        """Every version of a table that is replaced as a whole, with the run_id that wrote it (0: the seed)."""
        schema = table_schema(table)
        versions = self.spark.createDataFrame([], schema).withColumn("run_id", F.lit(0).cast("bigint"))
        if self._seed_exists(table):
            versions = self.spark.read.schema(schema).parquet(f"{self.seed_dir}/{table}.parquet").withColumn("run_id", F.lit(0).cast("bigint"))
        ids = [r.run_id for r in self.runs() if r.published and table in (r.replaced or [])]
        if not ids:
            return versions
        stored = self.spark.read.schema(T.StructType(schema.fields + [T.StructField("run_id", T.LongType())])).parquet(f"{self.root}/tables/{table}")
        return versions.unionByName(stored.filter(F.col("run_id").isin(ids)))

    def begin(self, kind: str, run_date=None, on_written: Callable[[str], None] | None = None) -> "Run":
        last = max((r.run_id for r in self.runs()), default=0)
        run_id = max(time.time_ns() // 1000, last + 1)
        return Run(self, run_id, kind, run_date, on_written)


class Branch(Warehouse):
    """A warehouse that begins with some runs of another and keeps its own to itself until they are published.

    Tables are written where the other warehouse keeps them, so publishing
    moves no data: it commits the branch's runs, all in one step.
    """

    def __init__(self, wh: Warehouse, runs: list):
        super().__init__(wh.spark, wh.root, wh.seed_dir)
        self.parent = wh
        self._start = runs
        self.staged: list = []

    def runs(self) -> list:
        return in_effect([*self._start, *self.staged])

    def record(self, runs: list) -> None:
        self.staged.extend(runs)

    def publish(self, withdrawn: list[int] = ()) -> None:
        """Commits the branch's runs to the other warehouse, where they take the place of the withdrawn ones."""
        first, *rest = self.staged
        self.parent.record([RunRow(*first[:-1], [*(first.withdrawn or []), *withdrawn]), *rest])
        self.staged = []


class Run:
    """One attempt to publish: writes under its ``run_id``, visible only after ``commit``."""

    def __init__(self, wh: Warehouse, run_id: int, kind: str, run_date, on_written):
        self.wh = wh
        self.run_id = run_id
        self.kind = kind
        self.run_date = run_date
        self.on_written = on_written
        self.written: list[str] = []
        self.replaced: list[str] = []
        self.withdrawn: list[int] = []
        self.started_at = dt.datetime.now(dt.timezone.utc)

    def seconds(self) -> float:
        """Time since the run began."""
        return (dt.datetime.now(dt.timezone.utc) - self.started_at).total_seconds()

    def _write(self, table: str, df: DataFrame) -> None:
        cols = table_schema(table).fieldNames()
        out = df.select(*cols).withColumn("run_id", F.lit(self.run_id).cast("bigint"))
        by = ["run_id"] + (["snapshot_date"] if table in FACT_TABLES else [])
        # Rebalancing by the layout columns gives few, well-sized files per
        # date; adaptive execution splits a date that is larger than the
        # advisory partition size over several tasks.
        out = out.hint("rebalance", *by[1:]) if len(by) > 1 else out.hint("rebalance")
        out.write.mode("append").partitionBy(*by).parquet(f"{self.wh.root}/tables/{table}")
        self.written.append(table)
        if self.on_written is not None:
            self.on_written(table)

    def rows(self, table: str) -> DataFrame:
        """The rows this run has written to ``table`` so far (its own partition only)."""
        schema = table_schema(table)
        base = f"{self.wh.root}/tables/{table}"
        path = f"{base}/run_id={self.run_id}"
        if not path_exists(self.wh.spark, path):
            return self.wh.spark.createDataFrame([], schema)
        with_run = T.StructType(schema.fields + [T.StructField("run_id", T.LongType())])
        return self.wh.spark.read.schema(with_run).option("basePath", base).parquet(path).select(*schema.fieldNames())

    def append(self, table: str, df: DataFrame) -> None:
        """Adds rows to ``table`` in this run."""
        self._write(table, df)

    def replace(self, table: str, df: DataFrame) -> None:
        """Makes ``df`` the whole content of ``table`` from this run on."""
        self._write(table, df)
        self.replaced.append(table)

    def withdraw(self, run_ids: list[int]) -> None:
        """Makes earlier runs count as never committed from this run on."""
        self.withdrawn.extend(run_ids)

    def row(self, published: bool = True, summary: dict | None = None) -> Row:
        """The run's row in ``runs``."""
        summary = summary or {}
        return RunRow(
            self.run_id,
            self.run_date,
            self.kind,
            published,
            list(self.replaced),
            list(self.written),
            *[None if summary.get(f) is None else int(summary[f]) for f in SUMMARY_FIELDS],
            self.started_at,
            dt.datetime.now(dt.timezone.utc),
            list(self.withdrawn),
        )

    def commit(self, published: bool = True, summary: dict | None = None) -> None:
        """Appends the run's row to ``runs``; from now on readers see all its writes."""
        self.wh.record([self.row(published, summary)])
