"""The daily load driven by Structured Streaming.

Landed listing pages, language payloads and page manifests arrive as Parquet
files in three folders.  One streaming query reads all of them (as a union in
a common envelope).  Every micro-batch

1. is appended to a landing buffer laid out by kind, run date and
   batch id, so each load reads only its run date's partitions.  A micro-batch
   replayed after a crash is appended again; the load already treats
   identical copies of a landed page or payload as one, so the copy changes
   nothing and no file is ever deleted;
2. finds the complete run dates: those whose manifest has arrived and whose
   named pages have all landed, however late the last of them was;
3. loads each complete run date not attempted yet, in ascending order and only
   after all earlier ones, with the batch load's rules and its atomic publish.

Loading waits for the end of the stream because micro-batches follow the files:
a manifest can be read before payloads that landed earlier.

Progress lives in two places that survive a restart: the query's checkpoint
(which files were consumed) and the warehouse's ``runs`` table (which run
dates were loaded, published or not).  A run date is therefore loaded exactly
once, however often the stream is stopped and restarted.  ``finish`` loads the
incomplete dates once no more input will come.  What lands after that is too
late for its run date: ``late_after_load`` lists it, and the stream goes on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.load import LoadResult, load_run_date
from ..schemas import LANGUAGE_PAYLOADS, LISTING_PAGES, PAGE_MANIFEST
from ..sources.tables import path_exists
from ..sources.warehouse import Warehouse

ENVELOPE = [
    ("kind", T.StringType()),
    ("run_date", T.DateType()),
    ("event_time", T.TimestampType()),
    ("account", T.StringType()),
    ("page", T.IntegerType()),
    ("landed_at", T.TimestampType()),
    ("body", T.StringType()),
    ("owner_login", T.StringType()),
    ("repo_name", T.StringType()),
    ("fetch_seq", T.LongType()),
    ("fetched_at", T.TimestampType()),
    ("languages", T.MapType(T.StringType(), T.LongType())),
]


def _envelope(df: DataFrame, kind: str, time_col: str) -> DataFrame:
    present = set(df.columns)
    cols = []
    for name, dtype in ENVELOPE:
        if name == "kind":
            cols.append(F.lit(kind).alias(name))
        elif name == "event_time":
            cols.append(F.col(time_col).alias(name))
        elif name in present:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


class StreamingLoad:
    """Loads landed run dates from three file streams into ``warehouse``."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        pages_dir: str,
        payloads_dir: str,
        manifest_dir: str,
        accounts: DataFrame,
        state_dir: str,
        max_files_per_trigger: int | None = None,
    ):
        self.spark = spark
        self.wh = warehouse
        self.pages_dir = pages_dir
        self.payloads_dir = payloads_dir
        self.accounts = accounts
        self.state_dir = state_dir.rstrip("/")
        self.manifest_dir = manifest_dir
        self.max_files = max_files_per_trigger
        self.results: list[LoadResult] = []

    # -- buffer ------------------------------------------------------------------------

    def _buffer_path(self) -> str:
        return f"{self.state_dir}/buffer"

    def buffered(self) -> DataFrame:
        schema = T.StructType([T.StructField(n, t) for n, t in ENVELOPE] + [T.StructField("batch_id", T.LongType())])
        if not path_exists(self.spark, self._buffer_path()):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._buffer_path())

    def buffered_pages(self) -> DataFrame:
        b = self.buffered().filter(F.col("kind") == "page")
        return b.select(*LISTING_PAGES.fieldNames())

    def buffered_payloads(self) -> DataFrame:
        b = self.buffered().filter(F.col("kind") == "payload")
        return b.select(*LANGUAGE_PAYLOADS.fieldNames())

    # -- completeness and loading -------------------------------------------------------

    def ready_dates(self, final: bool = False) -> list[dt.date]:
        """Run dates to load now, ascending: complete ones up to the first incomplete, or all when ``final``.

        Only run dates not attempted yet are read from the buffer, so the
        check prunes the buffer to their partitions.  A run date older than
        one already attempted can no longer be loaded and is left out.
        """
        done = self.wh.attempted_dates()
        rows = self.buffered().filter(F.col("kind").isin("page", "manifest"))
        if done:
            rows = rows.filter(F.col("run_date") > F.lit(max(done)))
        has = lambda kind: F.max((F.col("kind") == kind).cast("int"))
        pages = rows.groupBy("run_date", "account", "page").agg(has("page").alias("landed"), has("manifest").alias("named"))
        dates = pages.groupBy("run_date").agg(
            F.max("named").alias("closed"), F.max(((F.col("named") == 1) & (F.col("landed") == 0)).cast("int")).alias("missing")
        )
        ready = []
        for r in dates.orderBy("run_date").collect():
            if not final and (not r.closed or r.missing):
                break
            ready.append(r.run_date)
        return ready

    def _load_ready(self, final: bool = False) -> None:
        self.wh.refresh()
        ready = self.ready_dates(final)
        batch_id = self.buffered().agg(F.max("batch_id")).first()[0] if ready else None
        for day in ready:
            result = load_run_date(self.wh, self.buffered_pages(), self.buffered_payloads(), self.accounts, day)
            self.results.append(result)
            marker = self.spark.createDataFrame([(day, batch_id)], "run_date date, loaded_in_batch bigint")
            marker.coalesce(1).write.mode("append").parquet(self._loaded_path())

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("append")
            .partitionBy("kind", "run_date", "batch_id")
            .parquet(self._buffer_path())
        )

    def _loaded_path(self) -> str:
        return f"{self.state_dir}/loaded"

    def late_after_load(self) -> DataFrame:
        """Pages and payloads that arrived in a micro-batch after their run date, or a later one, was loaded.

        They were not part of any load.  One row per arrival with the first
        batch that closed its run date; ``name`` is the account of a page or
        the ``owner/repository`` of a payload.
        """
        landed = self.buffered().filter(F.col("kind").isin("page", "payload"))
        name = F.coalesce("account", F.concat_ws("/", "owner_login", "repo_name"))
        arrivals = landed.groupBy("kind", "run_date", name.alias("name"), "page", "batch_id").agg(F.min("event_time").alias("landed_at"))
        if path_exists(self.spark, self._loaded_path()):
            loaded = self.spark.read.schema("run_date date, loaded_in_batch bigint").parquet(self._loaded_path())
        else:
            loaded = self.spark.createDataFrame([], "run_date date, loaded_in_batch bigint")
        days = arrivals.select("run_date").distinct().join(loaded.withColumnRenamed("run_date", "closing"), F.col("closing") >= F.col("run_date"))
        closed = days.groupBy("run_date").agg(F.min("loaded_in_batch").alias("loaded_in_batch"))
        return (
            arrivals.join(closed, "run_date")
            .filter(F.col("batch_id") > F.col("loaded_in_batch"))
            .select("kind", "run_date", "name", "page", "landed_at", "batch_id", "loaded_in_batch")
        )

    # -- running ----------------------------------------------------------------------

    def stream(self) -> DataFrame:
        reader = self.spark.readStream
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        pages = reader.schema(LISTING_PAGES).parquet(self.pages_dir)
        payloads = reader.schema(LANGUAGE_PAYLOADS).parquet(self.payloads_dir)
        manifest = reader.schema(PAGE_MANIFEST).parquet(self.manifest_dir)
        landed = _envelope(pages, "page", "landed_at").unionByName(_envelope(payloads, "payload", "fetched_at"))
        return landed.unionByName(_envelope(manifest, "manifest", "closed_at"))

    def run_available(self) -> None:
        """Reads every file that has landed so far, then loads the run dates that are complete."""
        query = (
            self.stream()
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self._load_ready()

    def finish(self) -> None:
        """Loads every remaining run date; call once no more input will land."""
        self._load_ready(final=True)
