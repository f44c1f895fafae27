"""Company totals that follow the landing pages, before any run date is complete.

The daily load publishes a run date once all its pages have landed.  Until then
``LiveTotals`` keeps the stars, forks, open issues and repositories of every
company current.  It is one streaming query:

1. The stored history is its first input: each repository's latest metrics, with
   the company stored for it.  Any landed record replaces them.
2. Each micro-batch keeps the newest values it has of every repository.  Of the
   latest run date the record first in arrival order counts, as in the daily
   load, so neither the order in which pages land nor a repeated page matters.
3. A repository whose values change gives two rows: the old values taken away
   from their company and the new ones added.  Summed per company and
   micro-batch they are appended to a table of changes, whose sums are the totals.

A micro-batch reads the kept values once and writes only those that it changes;
a company with very many repositories is spread over all of them.  A restart goes
on from the query's checkpoint.  A micro-batch that is repeated after a crash
looks at the values of those before it only, so it appends the same rows under the
same number again, and the totals count them once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.batch import validate_records
from ..plans.views import current_repo_metrics
from ..schemas import LISTING_PAGES
from ..session import scratch_path
from ..sources.landed import parse_listing_records
from ..sources.tables import path_exists

#: A repository's values and their place: the smallest place is the newest.
VALUES = "stored int, days_back int, account string, page int, pos int, company_id long, stars long, forks long, issues long"
CHANGES = "company_id long, repo_count long, total_stars long, total_forks long, total_open_issues long"
_TOTALS = ["repo_count", "total_stars", "total_forks", "total_open_issues"]
_VALUE_NAMES = [column.split()[0] for column in VALUES.split(", ")]
_LOWEST = -(2**31)


def _days_back(day: str):
    """Days from a date to a fixed far one, so that later dates come first and NULL last."""
    return F.coalesce(F.datediff(F.lit(dt.date(9999, 12, 31)), day), F.lit(2**31 - 1)).alias("days_back")


def _count(name: str):
    return F.coalesce(F.col(name).cast("long"), F.lit(0))


def stored_values(snapshots: DataFrame, repos: DataFrame) -> DataFrame:
    """The latest stored metrics of every repository whose company is known."""
    owners = repos.groupBy(F.col("id").alias("repo_id")).agg(F.min("company_id").alias("company_id")).where("company_id is not null")
    return current_repo_metrics(snapshots).join(owners, "repo_id").select(
        "repo_id",
        F.lit(1).alias("stored"),
        _days_back("snapshot_date"),
        F.lit("").alias("account"),
        F.lit(0).alias("page"),
        F.lit(0).alias("pos"),
        "company_id",
        _count("stars").alias("stars"),
        _count("forks").alias("forks"),
        _count("open_issues").alias("issues"),
    )


def landed_values(pages: DataFrame) -> DataFrame:
    """The values of every valid record on the pages; malformed pages have none."""
    records = validate_records(parse_listing_records(pages)).where("reject_reason is null")
    return records.select(
        F.col("id").alias("repo_id"),
        F.lit(0).alias("stored"),
        _days_back("run_date"),
        # A mark before the name keeps a NULL account apart from an empty one, and first.
        F.coalesce(F.concat(F.lit("="), "account"), F.lit("")).alias("account"),
        F.coalesce("page", F.lit(_LOWEST)).alias("page"),
        "pos",
        F.col("owner_id").cast("long").alias("company_id"),
        _count("stargazers_count").alias("stars"),
        _count("forks_count").alias("forks"),
        _count("open_issues_count").alias("issues"),
    )


def _newest(values: DataFrame, name: str) -> DataFrame:
    """Each repository's newest values as one struct: the smallest, as its place stands first."""
    return values.groupBy("repo_id").agg(F.min(F.struct(*_VALUE_NAMES)).alias(name))


def _moves(changed: DataFrame) -> DataFrame:
    """What repositories (was, now) take from their old companies and bring to the new ones."""

    def move(values: str, sign: int):
        own = lambda c: F.col(f"{values}.{c}") * sign
        return F.struct(
            F.col(f"{values}.company_id").alias("company_id"),
            F.lit(sign).cast("long").alias("repo_count"),
            own("stars").alias("total_stars"),
            own("forks").alias("total_forks"),
            own("issues").alias("total_open_issues"),
        )

    both = F.when(F.col("was").isNull(), F.array(move("now", 1))).otherwise(F.array(move("now", 1), move("was", -1)))
    return changed.select(F.explode(both).alias("move")).select("move.*")


class LiveTotals:
    """Current totals per company from a folder in which listing pages land.

    ``snapshots`` and ``repos`` are the stored history; they are read when the
    totals start for the first time.  ``state_dir`` keeps all progress, and must
    be a shared folder.
    """

    def __init__(self, spark: SparkSession, pages_dir: str, snapshots: DataFrame, repos: DataFrame, state_dir: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.pages_dir = pages_dir
        self.snapshots = snapshots
        self.repos = repos
        self.state_dir = state_dir.rstrip("/")
        self.max_files = max_files_per_trigger

    def _save_history(self) -> str:
        """The folder with the stored values; what a broken attempt left there only repeats them."""
        path = f"{self.state_dir}/stored"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            stored_values(self.snapshots, self.repos).write.mode("append").parquet(path)
        return path

    def _kept(self, batch_id: int) -> DataFrame:
        """All values that micro-batches before this one kept."""
        path, schema = f"{self.state_dir}/newest", f"repo_id long, {VALUES}, batch_id long"
        kept = self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)
        return kept.where(F.col("batch_id") < batch_id)

    def _saved(self, df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_path(self.spark, purpose)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch_id")
        came = self._saved(batch, "landed-values")  # the records are parsed once
        before = self._kept(batch_id).join(came.select("repo_id").distinct(), "repo_id", "left_semi")
        changed = _newest(came, "now").join(_newest(before, "was"), "repo_id", "left").where("was is null or now < was")
        changed = self._saved(changed, "changed-values")
        changed.select("repo_id", "now.*", number).write.mode("append").parquet(f"{self.state_dir}/newest")
        sums = _moves(changed).groupBy("company_id").agg(*[F.sum(c).alias(c) for c in _TOTALS])
        sums.select("*", number).write.mode("append").parquet(f"{self.state_dir}/changes")

    def run_available(self) -> None:
        """Brings the totals up to date with every page that has landed so far."""
        history = self._save_history()
        reader = self.spark.readStream
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        stored = reader.schema(f"repo_id long, {VALUES}").parquet(history)
        landed = landed_values(reader.schema(LISTING_PAGES).parquet(self.pages_dir))
        query = (
            stored.unionByName(landed)
            .writeStream
            .foreachBatch(self._append)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def totals(self) -> DataFrame:
        """One row per company that has a repository, as of the last micro-batch."""
        path = f"{self.state_dir}/changes"
        schema = f"{CHANGES}, batch_id long"
        changes = self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)
        once = changes.dropDuplicates(["batch_id", "company_id"])
        return once.groupBy("company_id").agg(*[F.sum(c).alias(c) for c in _TOTALS]).where("repo_count > 0")
