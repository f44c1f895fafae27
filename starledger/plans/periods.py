"""The daily history stored as periods of equal values.

Most daily rows repeat the day before, so a period per stretch of equal values
takes a fraction of the space.  Every day can be read back from the periods and
the list of run dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import FACT_TABLES
from ..sources.warehouse import Warehouse

PERIOD_TABLES = {"repo_snapshots": "repo_periods", "language_snapshots": "language_periods"}


def value_periods(facts: DataFrame) -> DataFrame:
    """The longest stretches of successive run dates with equal values, repeated rows counted once.

    Run dates are those found in facts.  Within one stretch of equal values the
    number of the run date and the row's own place grow alike, so their
    difference names the stretch.  One shuffle serves the window and the
    aggregate, and a window holds one row per run date.  Run dates are numbered
    after it, so that it moves no more than the facts.
    """
    values = [c for c in facts.columns if c != "snapshot_date"]
    days = facts.select("snapshot_date").distinct()
    numbered = days.withColumn("nth", F.row_number().over(Window.orderBy("snapshot_date")))  # one row per run date
    place = F.dense_rank().over(Window.partitionBy(*values).orderBy("nth"))
    stretches = facts.repartition(*values).join(F.broadcast(numbered), "snapshot_date").withColumn("stretch", F.col("nth") - place)
    return stretches.groupBy(*values, "stretch").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        (F.max("nth") - F.min("nth") + 1).cast("bigint").alias("run_dates"),
    ).drop("stretch")


def _run_dates(wh: Warehouse, table: str) -> DataFrame:
    """One row: the ascending run dates of a fact table that is stored as periods."""
    days = wh.table("period_dates").filter(F.col("table_name") == table)
    return F.broadcast(days.agg(F.sort_array(F.collect_list("snapshot_date")).alias("calendar")))


def _days_of_period():
    """A period's run dates, taken from the calendar."""
    return F.slice("calendar", F.array_position("calendar", F.col("valid_from")).cast("int"), F.col("run_dates").cast("int"))


def daily_rows(wh: Warehouse, table: str) -> DataFrame:
    """The distinct rows of a fact table, written out from its stored periods."""
    written = wh.table(PERIOD_TABLES[table]).join(_run_dates(wh, table)).withColumn("snapshot_date", F.explode(_days_of_period()))
    return written.select(*wh.table(table).columns)


def unlike_rows(wh: Warehouse, table: str) -> DataFrame:
    """Rows that a fact table has and its stored periods lack, or have more than once, and the reverse.

    Periods are dealt out whole and written out by day only where they meet
    the facts of the same values, so the history is shuffled once.
    """
    facts = wh.table(table)
    values = [c for c in facts.columns if c != "snapshot_date"]
    given = facts.select(*values, F.col("snapshot_date").alias("valid_from"), F.lit(None).cast("bigint").alias("run_dates"))
    stored = wh.table(PERIOD_TABLES[table]).select(*values, "valid_from", "run_dates")
    is_given = F.col("run_dates").isNull()
    days = F.when(is_given, F.array("valid_from")).otherwise(_days_of_period())
    daily = given.unionByName(stored).repartition(*values).join(_run_dates(wh, table)).select(
        *values, is_given.cast("int").alias("given"), F.explode(days).alias("snapshot_date")
    )
    return daily.groupBy(*facts.columns).agg(F.max("given").alias("given"), F.sum(1 - F.col("given")).alias("read")).filter("given != read")


def compact_history(wh: Warehouse) -> DataFrame:
    """Stores both fact tables as periods, once they read back as the daily rows; returns the periods of the metrics."""
    run = wh.begin("derive")
    for table in FACT_TABLES:
        run.replace(PERIOD_TABLES[table], value_periods(wh.table(table)))
    days = [wh.table(t).select(F.lit(t).alias("table_name"), "snapshot_date").distinct() for t in FACT_TABLES]
    run.replace("period_dates", days[0].unionByName(days[1]))
    stored = wh.with_run(run)
    for table in FACT_TABLES:
        if not unlike_rows(stored, table).isEmpty():
            raise ValueError(f"the periods of {table} do not read back as its daily rows")
    run.commit()
    return wh.table("repo_periods")


COMPACT_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM repo_snapshots),
days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS nth FROM (SELECT DISTINCT snapshot_date FROM s)),
marked AS (
  SELECT s.*, nth,
    (nth - 1, stars, forks, open_issues) IS DISTINCT FROM (lag(nth) OVER w, lag(stars) OVER w, lag(forks) OVER w, lag(open_issues) OVER w) AS begins
  FROM s JOIN days USING (snapshot_date) WINDOW w AS (PARTITION BY repo_id ORDER BY snapshot_date)),
phases AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY repo_id ORDER BY snapshot_date) AS phase FROM marked)
SELECT repo_id, min(snapshot_date), max(snapshot_date), any_value(stars), any_value(forks), any_value(open_issues), count(*)
FROM phases GROUP BY repo_id, phase
"""
