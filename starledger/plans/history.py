"""Versions of names and logins over time, and pages that landed late.

Dimensions keep the values of their first load, so renames and transfers show
up only in the landed listings.  These reports merge the stored first values
with what each landed run date saw into validity intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.latest import last_per_key, last_values
from ..operators.versions import version_intervals
from ..sources.landed import ARRIVAL_ORDER, repo_listing_scan
from .batch import LANDED_RECORDS_CTES, validate_records


def _valid_records(pages: DataFrame) -> DataFrame:
    return validate_records(repo_listing_scan(pages)).filter(F.col("reject_reason").isNull())


def repo_name_history(repos: DataFrame, snapshots: DataFrame, pages: DataFrame, history_start: dt.date) -> DataFrame:
    """Versions of each repository's (name, company_id).

    Observations: the stored row, dated its first snapshot (``history_start``
    when it has none), and on every landed run date the last record of that id
    in arrival order.
    """
    first_seen = snapshots.groupBy("repo_id").agg(F.min("snapshot_date").alias("d"))
    stored = repos.select(F.col("id").alias("repo_id"), "name", "company_id").join(first_seen, "repo_id", "left")
    stored = stored.select(
        "repo_id", "name", "company_id", F.coalesce("d", F.lit(history_start)).alias("d"), F.lit(0).alias("src")
    )
    order = [F.col(c) for c in ARRIVAL_ORDER]
    seen = last_per_key(_valid_records(pages), ["run_date", "id"], order).select(
        F.col("id").alias("repo_id"), "name", F.col("owner_id").alias("company_id"), F.col("run_date").alias("d"),
        F.lit(1).alias("src"),
    )
    return version_intervals(stored.unionByName(seen), ["repo_id"], ["name", "company_id"], "d", "src")


def company_login_history(companies: DataFrame, pages: DataFrame, history_start: dt.date) -> DataFrame:
    """Versions of each company's login: the stored name at ``history_start``, then the
    owner login of the last valid record of that owner on every landed run date."""
    stored = companies.select(
        "company_id", F.col("company_name").alias("login"), F.lit(history_start).alias("d"), F.lit(0).alias("src")
    )
    seen = last_values(_valid_records(pages), ["run_date", "owner_id"], ARRIVAL_ORDER, ["owner_login"]).select(
        F.col("owner_id").alias("company_id"), F.col("owner_login").alias("login"), F.col("run_date").alias("d"),
        F.lit(1).alias("src"),
    )
    return version_intervals(stored.unionByName(seen), ["company_id"], ["login"], "d", "src")


def company_history_by_owner(snapshots: DataFrame, name_history: DataFrame, login_history: DataFrame) -> DataFrame:
    """Totals per company and day, each repository counted for its owner of that day.

    Snapshots meet the versions of their repository by key, then by date; a
    repository has few versions, so the join stays about as large as the
    snapshots.  Totals are combined before they are named with the login of the
    day.  A snapshot without a version drops out; a company without a login that
    day has NULL.
    """
    valid = (F.col("valid_from") <= F.col("snapshot_date")) & (F.col("valid_to").isNull() | (F.col("snapshot_date") < F.col("valid_to")))
    owners = name_history.select("repo_id", "company_id", "valid_from", "valid_to")
    owned = snapshots.dropDuplicates(["repo_id", "snapshot_date"]).join(owners, "repo_id").filter(valid)
    total = lambda c: F.sum(c).cast("bigint").alias(f"total_{c}")
    totals = owned.groupBy("company_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("repo_count"), total("stars"), total("forks"), total("open_issues")
    )
    same_day = (totals.company_id == login_history.company_id) & valid
    return totals.join(login_history, same_day, "left").select(
        totals.company_id, "snapshot_date", "login", "repo_count", "total_stars", "total_forks", "total_open_issues"
    )


def repo_transfers(name_history: DataFrame) -> DataFrame:
    """Repositories whose owning company changed, from their name history.

    One row per change: the previous and the new company id and the first
    date the new owner was seen.  The window runs per repository over its few
    versions.
    """
    w = Window.partitionBy("repo_id").orderBy("valid_from")
    with_prev = name_history.select(
        "repo_id", "name", "company_id", "valid_from", F.lag("company_id").over(w).alias("from_company_id"),
        F.row_number().over(w).alias("__n"),
    )
    moved = with_prev.filter((F.col("__n") > 1) & ~F.col("from_company_id").eqNullSafe(F.col("company_id")))
    return moved.select(
        "repo_id",
        "name",
        "from_company_id",
        F.col("company_id").alias("to_company_id"),
        F.col("valid_from").alias("transferred_on"),
    )


def late_page_report(pages: DataFrame) -> DataFrame:
    """Pages that landed after the first page of the next run date had landed.

    Per-date first arrivals hold one row per run date; the ``lead`` over them
    runs in one task on that small table, then is broadcast to the pages.
    """
    firsts = pages.groupBy("run_date").agg(F.min("landed_at").alias("first_landed"))
    nxt = firsts.select(
        "run_date", F.lead("first_landed").over(Window.orderBy("run_date")).alias("next_first")
    ).filter(F.col("next_first").isNotNull())
    arrivals = pages.groupBy("run_date", "account", "page").agg(F.min("landed_at").alias("landed_at"))
    return (
        arrivals.join(F.broadcast(nxt), "run_date")
        .filter(F.col("landed_at") > F.col("next_first"))
        .select("run_date", "account", "page", "landed_at", "next_first")
    )


# -- the same queries in plain SQL ----------------------------------------------------
# Plain SQL over the stored and landed tables; the history starts at the
# earliest stored snapshot date.

LATE_PAGE_REPORT_SQL = """
WITH firsts AS (SELECT run_date, MIN(landed_at) AS first_landed FROM listing_pages GROUP BY run_date),
nxt AS (SELECT run_date, LEAD(first_landed) OVER (ORDER BY run_date) AS next_first FROM firsts),
arrivals AS (SELECT run_date, account, page, MIN(landed_at) AS landed_at FROM listing_pages GROUP BY 1, 2, 3)
SELECT a.run_date, a.account, a.page, a.landed_at AT TIME ZONE 'UTC' AS landed_at,
       n.next_first AT TIME ZONE 'UTC' AS next_first
FROM arrivals a JOIN nxt n USING (run_date)
WHERE n.next_first IS NOT NULL AND a.landed_at > n.next_first
"""

_VERSIONS = """
flagged AS (
  SELECT *, ROW_NUMBER() OVER w AS rn, {lags} FROM obs
  WINDOW w AS (PARTITION BY {key} ORDER BY d, src)),
starts AS (SELECT * FROM flagged WHERE rn = 1 OR {changed})
SELECT {key}, {values}, d AS valid_from, LEAD(d) OVER (PARTITION BY {key} ORDER BY d, src) AS valid_to
FROM starts"""

REPO_NAME_HISTORY_SQL = f"""WITH {LANDED_RECORDS_CTES},
first_seen AS (SELECT repo_id, MIN(snapshot_date) AS d FROM repo_snapshots GROUP BY repo_id),
stored AS (
  SELECT r.id AS repo_id, r.name, r.company_id,
         COALESCE(f.d, (SELECT MIN(snapshot_date) FROM repo_snapshots)) AS d, 0 AS src
  FROM repos r LEFT JOIN first_seen f ON f.repo_id = r.id),
seen AS (
  SELECT id AS repo_id, name, owner_id AS company_id, run_date AS d, 1 AS src FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_date, id ORDER BY account DESC, page DESC, pos DESC) AS rn
    FROM validated WHERE reject_reason IS NULL) WHERE rn = 1),
obs AS (SELECT * FROM stored UNION ALL SELECT * FROM seen),
""" + _VERSIONS.format(
    key="repo_id",
    values="name, company_id",
    lags="LAG(name) OVER w AS p_name, LAG(company_id) OVER w AS p_company",
    changed="p_name IS DISTINCT FROM name OR p_company IS DISTINCT FROM company_id",
)

COMPANY_LOGIN_HISTORY_SQL = f"""WITH {LANDED_RECORDS_CTES},
stored AS (
  SELECT company_id, company_name AS login, (SELECT MIN(snapshot_date) FROM repo_snapshots) AS d, 0 AS src
  FROM companies),
seen AS (
  SELECT owner_id AS company_id, owner_login AS login, run_date AS d, 1 AS src FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_date, owner_id ORDER BY account DESC, page DESC, pos DESC) AS rn
    FROM validated WHERE reject_reason IS NULL) WHERE rn = 1),
obs AS (SELECT * FROM stored UNION ALL SELECT * FROM seen),
""" + _VERSIONS.format(
    key="company_id", values="login", lags="LAG(login) OVER w AS p_login", changed="p_login IS DISTINCT FROM login"
)

REPO_TRANSFER_REPORT_SQL = REPO_NAME_HISTORY_SQL.replace("WITH ", "WITH versions AS (WITH ", 1) + """)
SELECT repo_id, name, from_company_id, company_id AS to_company_id, valid_from AS transferred_on FROM (
  SELECT *, LAG(company_id) OVER (PARTITION BY repo_id ORDER BY valid_from) AS from_company_id,
         ROW_NUMBER() OVER (PARTITION BY repo_id ORDER BY valid_from) AS n
  FROM versions)
WHERE n > 1 AND from_company_id IS DISTINCT FROM company_id
"""
