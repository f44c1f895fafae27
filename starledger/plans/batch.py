"""One run date's batch: from landed pages to the rows a load would write.

``RunBatch`` holds every intermediate of one run as a lazy DataFrame, named
after the step it performs.  A load publishes some of them; the check and
summary queries read others.  Nothing here writes.

Arrival order inside a run date is (account, page, pos), text compared
bytewise.  Dimensions keep the last record per key in that order, facts the
first.  Cursors, accounts and languages are small, keyed tables; the large
inputs (records, stored history) are only ever joined on their keys.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import iso_to_ntz, midnight, page_shape, since_text
from ..operators.keys import assign_surrogate_ids, insert_if_absent, upsert
from ..operators.latest import first_per_key, last_per_key, last_values
from ..schemas import FACT_TABLES
from ..session import scratch_path
from .views import current_repo_languages, current_repo_metrics
from ..sources.landed import ARRIVAL_ORDER, PAGE_KEY, account_scope, latest_payloads, repo_listing_scan

# Low-volume warning threshold: a full metric snapshot under this many rows.
LOW_VOLUME_ROWS = 5


def validate_records(records: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: 'missing_id' for id NULL or 0, else 'missing_owner'
    when the owner has no id (owner NULL, ``{}`` or without id), else NULL."""
    reason = (
        F.when(F.col("id").isNull() | (F.col("id") == 0), F.lit("missing_id"))
        .when(F.col("owner_id").isNull(), F.lit("missing_owner"))
        .otherwise(F.lit(None).cast("string"))
    )
    return records.withColumn("reject_reason", reason)


def page_problems(pages: DataFrame) -> DataFrame:
    """Distinct pages whose body is not a complete JSON array, with the reason."""
    shaped = pages.select(*PAGE_KEY, page_shape(F.col("body")).alias("reason"))
    return shaped.filter(F.col("reason") != "array").dropDuplicates(PAGE_KEY)


def cursors(accounts: DataFrame, ingestion_state: DataFrame) -> DataFrame:
    """Each account's stored last run (exact, case-sensitive name) and its ``since`` text."""
    state = ingestion_state.select(F.col("source").alias("account"), "last_run").dropDuplicates(["account"])
    return accounts.join(state, "account", "left").select(
        "account", "last_run", since_text(F.col("last_run")).alias("since")
    )


def keep_changed(records: DataFrame, ingestion_state: DataFrame) -> DataFrame:
    """Records updated at or after their account's cursor.

    A record is kept when the cursor is absent or NULL, or when ``updated_at``
    is NULL or unparsable.  The cursor table has one row per account, so this
    join is small on one side.
    """
    state = ingestion_state.select(F.col("source").alias("account"), F.col("last_run").alias("__cursor")).dropDuplicates(
        ["account"]
    )
    ts = iso_to_ntz(F.col("updated_at"))
    joined = records.join(state, "account", "left")
    kept = joined.filter(F.col("__cursor").isNull() | ts.isNull() | (ts >= F.col("__cursor")))
    return kept.drop("__cursor")


class RunBatch:
    """All intermediates of loading landed run date ``run_date``.

    ``stored`` is anything with ``table(name) -> DataFrame`` giving the
    warehouse as it stands before the run.  ``pages`` and ``payloads`` are the
    landed inputs (any run dates; this batch filters its own).  ``accounts`` is
    the requested account list (possibly empty).
    """

    def __init__(
        self,
        stored,
        pages: DataFrame,
        payloads: DataFrame,
        accounts: DataFrame,
        run_date,
        current_metrics: DataFrame | None = None,
        current_languages: DataFrame | None = None,
        usable_only: bool = False,
    ):
        self.stored = stored
        self._current_metrics = current_metrics
        self._current_languages = current_languages
        self.run_date = run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))
        self.pages = pages.filter(F.col("run_date") == F.lit(self.run_date))
        self.payloads = payloads.filter(F.col("run_date") == F.lit(self.run_date))
        self.requested = accounts
        self.usable_only = usable_only

    def _d(self):
        return F.lit(self.run_date).alias("snapshot_date")

    # -- scope and cursors ---------------------------------------------------------

    @cached_property
    def accounts(self) -> DataFrame:
        return account_scope(self.requested, self.stored.table("companies"))

    @cached_property
    def cursor_lookup(self) -> DataFrame:
        return cursors(self.accounts, self.stored.table("ingestion_state"))

    @cached_property
    def new_cursors(self) -> DataFrame:
        """The ingestion state after the run: every scoped name moves to midnight of the run date."""
        moved = self.accounts.select(F.col("account").alias("source"), midnight(self.run_date).alias("last_run"))
        return upsert(self.stored.table("ingestion_state"), moved, ["source"])

    # -- records ---------------------------------------------------------------------

    @cached_property
    def records(self) -> DataFrame:
        """Every record of the run date with its ``reject_reason``; with ``usable_only``
        a record without a name or full name is rejected too, as 'missing_name'."""
        records = validate_records(repo_listing_scan(self.pages))
        if not self.usable_only:
            return records
        nameless = F.when(F.col("name").isNull() | F.col("full_name").isNull(), F.lit("missing_name"))
        return records.withColumn("reject_reason", F.coalesce("reject_reason", nameless))

    @cached_property
    def bad_pages(self) -> DataFrame:
        return page_problems(self.pages)

    @cached_property
    def changed(self) -> DataFrame:
        """Valid records of the run kept by the cursor filter: the batch."""
        valid = self.records.filter(F.col("reject_reason").isNull())
        return keep_changed(valid, self.stored.table("ingestion_state"))

    @cached_property
    def changed_repo_ids(self) -> DataFrame:
        return self.changed.select(F.col("id").alias("repo_id")).distinct()

    def _order(self):
        return [F.col(c) for c in ARRIVAL_ORDER]

    @cached_property
    def project_companies(self) -> DataFrame:
        """One row per owner: the login of its last record.  An owner can hold a
        large share of a listing, so this is a partial aggregate, not a window."""
        last = last_values(self.changed, ["owner_id"], ARRIVAL_ORDER, ["owner_login"])
        return last.select(F.col("owner_id").alias("company_id"), F.col("owner_login").alias("company_name"))

    @cached_property
    def project_repos(self) -> DataFrame:
        last = last_per_key(self.changed, ["id"], self._order())
        return last.select(
            "id",
            F.col("owner_id").alias("company_id"),
            "name",
            "full_name",
            "language",
            iso_to_ntz(F.col("created_at")).alias("created_at"),
            iso_to_ntz(F.col("updated_at")).alias("updated_at"),
        )

    @cached_property
    def fresh_repo_snapshots(self) -> DataFrame:
        first = first_per_key(self.changed, ["id"], self._order())
        return first.select(
            F.col("id").alias("repo_id"),
            self._d(),
            F.col("stargazers_count").alias("stars"),
            F.col("forks_count").alias("forks"),
            F.col("open_issues_count").alias("open_issues"),
        )

    # -- languages --------------------------------------------------------------------

    @cached_property
    def attach_languages(self) -> DataFrame:
        maps = latest_payloads(self.payloads).select(
            F.col("owner_login"), F.col("repo_name").alias("name"), "languages"
        )
        return self.changed.join(maps, ["owner_login", "name"], "left").select(
            "account", "page", "pos", F.col("id").alias("repo_id"), "languages"
        )

    @cached_property
    def explode_languages(self) -> DataFrame:
        entries = self.attach_languages.select(
            "repo_id", "account", "page", "pos", F.explode("languages").alias("language_name", "bytes")
        )
        first = first_per_key(entries, ["repo_id", "language_name"], self._order())
        return first.select("repo_id", self._d(), "language_name", "bytes")

    @cached_property
    def distinct_languages(self) -> DataFrame:
        return self.explode_languages.select("language_name").distinct()

    @cached_property
    def missing_languages(self) -> DataFrame:
        """Changed repositories with no language row (empty or missing map)."""
        return self.changed_repo_ids.join(
            self.explode_languages.select("repo_id"), "repo_id", "left_anti"
        )

    @cached_property
    def insert_languages(self) -> DataFrame:
        """New names get ids after the largest stored id, in bytewise name order."""
        stored = self.stored.table("languages")
        new_names = insert_if_absent(self.distinct_languages, stored, ["language_name"])
        top = stored.agg(F.max("language_id")).first()[0] or 0
        return assign_surrogate_ids(new_names, "language_name", "language_id", top).select(
            "language_id", "language_name"
        )

    @cached_property
    def resolve_language_ids(self) -> DataFrame:
        known = self.stored.table("languages").select("language_id", "language_name").unionByName(self.insert_languages)
        return self.explode_languages.join(known, "language_name").select(
            "repo_id", "snapshot_date", "language_id", "bytes"
        )

    # -- carry forward and the full snapshot ------------------------------------------------

    def freeze(self, name: str) -> DataFrame:
        """Saves one intermediate in the session's shared folder and uses it from now on.

        Later steps then read the columns they need of the saved rows instead of
        computing them again, and the values stay fixed while the run writes.
        """
        rows = getattr(self, name)
        path = scratch_path(rows.sparkSession, f"batch-{name.replace('_', '-')}")
        rows.write.parquet(path)
        frozen = rows.sparkSession.read.schema(rows.schema).parquet(path)
        self.__dict__[name] = frozen
        return frozen

    @cached_property
    def current_metrics(self) -> DataFrame:
        """Latest metrics per stored repository: a kept table when given, else from the history."""
        if self._current_metrics is not None:
            return self._current_metrics
        return current_repo_metrics(self.stored.table("repo_snapshots"))

    @cached_property
    def current_languages(self) -> DataFrame:
        if self._current_languages is not None:
            return self._current_languages
        return current_repo_languages(self.stored.table("language_snapshots"))

    @cached_property
    def carry_forward_metrics(self) -> DataFrame:
        current = self.current_metrics
        absent = current.join(self.changed_repo_ids, "repo_id", "left_anti")
        return absent.select("repo_id", self._d(), "stars", "forks", "open_issues")

    @cached_property
    def carry_forward_languages(self) -> DataFrame:
        current = self.current_languages
        absent = current.join(self.changed_repo_ids, "repo_id", "left_anti")
        return absent.select("repo_id", self._d(), "language_id", "bytes")

    @cached_property
    def hybrid_repo_snapshot(self) -> DataFrame:
        return self.fresh_repo_snapshots.unionByName(self.carry_forward_metrics)

    @cached_property
    def hybrid_language_snapshot(self) -> DataFrame:
        return self.resolve_language_ids.unionByName(self.carry_forward_languages)

    # -- inserts ------------------------------------------------------------------------

    @cached_property
    def insert_companies(self) -> DataFrame:
        return insert_if_absent(self.project_companies, self.stored.table("companies"), ["company_id"])

    @cached_property
    def insert_repos(self) -> DataFrame:
        return insert_if_absent(self.project_repos, self.stored.table("repos"), ["id"])

    def _stored_on_run_date(self, table: str) -> DataFrame:
        return self.stored.table(table).filter(F.col("snapshot_date") == F.lit(self.run_date))

    @cached_property
    def date_is_new(self) -> bool:
        """No stored fact bears the run date, so the full snapshots are added as they are."""
        return all(self._stored_on_run_date(table).isEmpty() for table in FACT_TABLES)

    @cached_property
    def insert_repo_snapshots(self) -> DataFrame:
        if self.date_is_new:
            return self.hybrid_repo_snapshot
        return insert_if_absent(
            self.hybrid_repo_snapshot, self._stored_on_run_date("repo_snapshots"), ["repo_id", "snapshot_date"]
        )

    @cached_property
    def insert_language_snapshots(self) -> DataFrame:
        if self.date_is_new:
            return self.hybrid_language_snapshot
        return insert_if_absent(
            self.hybrid_language_snapshot,
            self._stored_on_run_date("language_snapshots"),
            ["repo_id", "snapshot_date", "language_id"],
        )

    @cached_property
    def metric_snapshot(self) -> DataFrame:
        """The run date's metric rows as they stand after the run."""
        if self.date_is_new:
            return self.hybrid_repo_snapshot
        stored = self._stored_on_run_date("repo_snapshots").dropDuplicates(["repo_id", "snapshot_date"])
        return stored.unionByName(self.insert_repo_snapshots)

    @cached_property
    def language_snapshot(self) -> DataFrame:
        """The run date's language rows as they stand after the run."""
        stored = self._stored_on_run_date("language_snapshots").dropDuplicates(
            ["repo_id", "snapshot_date", "language_id"]
        )
        return stored.unionByName(self.insert_language_snapshots)

    @cached_property
    def next_current_metrics(self) -> DataFrame:
        """Latest metrics per repository after the run: the run date's rows, as every repository gets one."""
        return self.metric_snapshot

    @cached_property
    def next_current_languages(self) -> DataFrame:
        """Latest bytes per (repository, language) after the run; pairs the run did not write keep theirs."""
        written = self.resolve_language_ids if self.date_is_new else self.language_snapshot  # carried rows repeat the current ones
        rows = written.select("repo_id", "language_id", "bytes")
        return upsert(self.current_languages, rows, ["repo_id", "language_id"])

    @cached_property
    def quarantine(self) -> DataFrame:
        """Rejected records with their reason, and unusable pages with reason 'bad_page'."""
        rejected = self.records.filter(F.col("reject_reason").isNotNull()).select(
            "run_date", "account", "page", "pos", F.col("reject_reason").alias("reason")
        )
        pages = self.bad_pages.select(
            "run_date", "account", "page", F.lit(None).cast("int").alias("pos"), F.lit("bad_page").alias("reason")
        )
        return rejected.unionByName(pages)

    # -- checks ----------------------------------------------------------------------------

    @cached_property
    def empty_accounts(self) -> DataFrame:
        """Accounts with pages on the run date but no record at all, before validation."""
        with_records = self.records.select("run_date", "account").distinct()
        return self.pages.select("run_date", "account").distinct().join(with_records, ["run_date", "account"], "left_anti")

    @cached_property
    def warnings(self) -> DataFrame:
        """What a load reports without stopping for it, one row each: accounts without
        records, rejected records, repositories without languages, a tiny snapshot."""
        rejected = self.records.filter(F.col("reject_reason").isNotNull())
        found = [
            self.empty_accounts.select(F.lit("empty_account").alias("kind"), "account"),
            rejected.select(F.lit("rejected_record").alias("kind"), "account", "page", "pos"),
            self.missing_languages.select(F.lit("missing_languages").alias("kind"), "repo_id"),
            self.low_volume().filter("is_low").select(F.lit("low_volume").alias("kind")),
        ]
        out = found[0]
        for rows in found[1:]:
            out = out.unionByName(rows, allowMissingColumns=True)
        return out.select(F.lit(self.run_date).alias("run_date"), "kind", "account", "page", "pos", "repo_id")

    @cached_property
    def null_required(self) -> DataFrame:
        """Batch records that would write a repository without a name or full name."""
        return self.changed.filter(F.col("name").isNull() | F.col("full_name").isNull())

    def low_volume(self) -> DataFrame:
        n = self.hybrid_repo_snapshot.agg(F.count(F.lit(1)).alias("n"))
        return n.select(
            F.lit(self.run_date).alias("run_date"),
            F.col("n").cast("bigint").alias("n"),
            (F.col("n") < LOW_VOLUME_ROWS).alias("is_low"),
        )

    def gate(self) -> DataFrame:
        """One row: bad pages and records missing a required field; passed when both are 0.

        With ``usable_only`` bad pages do not count: they are only quarantined.
        """
        flags = self.bad_pages.select(F.lit(1).alias("b"), F.lit(0).alias("n")).unionByName(
            self.null_required.select(F.lit(0).alias("b"), F.lit(1).alias("n"))
        )
        totals = flags.agg(
            F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bad_pages"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("null_required"),
        )
        return totals.select(
            F.lit(self.run_date).alias("run_date"),
            "bad_pages",
            "null_required",
            ((F.lit(self.usable_only) | (F.col("bad_pages") == 0)) & (F.col("null_required") == 0)).alias("passed"),
        )


# -- the same queries in plain SQL ----------------------------------------------------
# Plain SQL over the stored and landed tables, registered under their own names,
# stating what each batch step returns for the next run date to load: the
# earliest landed run date after the newest stored snapshot.  The tests run it
# on DuckDB and compare with the plans above.

LANDED_RECORDS_CTES = """
run AS (
  SELECT MIN(run_date) AS d FROM listing_pages
  WHERE run_date > (SELECT MAX(snapshot_date) FROM repo_snapshots)),
pages AS (SELECT DISTINCT run_date, account, page, body FROM listing_pages),
arrays AS (
  SELECT * FROM pages
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
elems AS (
  SELECT run_date, account, page, pos, json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM arrays)),
records AS (
  SELECT run_date, account, page, CAST(pos AS INTEGER) AS pos,
         TRY_CAST(e->>'$.id' AS BIGINT) AS id,
         TRY_CAST(e->>'$.owner.id' AS BIGINT) AS owner_id,
         e->>'$.owner.login' AS owner_login,
         e->>'$.name' AS name, e->>'$.full_name' AS full_name, e->>'$.language' AS language,
         e->>'$.created_at' AS created_at, e->>'$.updated_at' AS updated_at,
         TRY_CAST(e->>'$.stargazers_count' AS BIGINT) AS stargazers_count,
         TRY_CAST(e->>'$.forks_count' AS BIGINT) AS forks_count,
         TRY_CAST(e->>'$.open_issues_count' AS INTEGER) AS open_issues_count
  FROM elems),
validated AS (
  SELECT *, CASE WHEN id IS NULL OR id = 0 THEN 'missing_id'
                 WHEN owner_id IS NULL THEN 'missing_owner' END AS reject_reason
  FROM records),
batch AS (
  SELECT v.*, TRY_CAST(regexp_replace(v.updated_at, 'Z$', '') AS TIMESTAMP) AS updated_ts
  FROM validated v LEFT JOIN ingestion_state s ON s.source = v.account
  WHERE v.run_date = (SELECT d FROM run) AND v.reject_reason IS NULL
    AND (s.last_run IS NULL
         OR TRY_CAST(regexp_replace(v.updated_at, 'Z$', '') AS TIMESTAMP) IS NULL
         OR TRY_CAST(regexp_replace(v.updated_at, 'Z$', '') AS TIMESTAMP) >= s.last_run)),
payload AS (
  SELECT run_date, owner_login, repo_name, fetch_seq, languages FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_date, owner_login, repo_name ORDER BY fetch_seq DESC) AS rn
    FROM language_payloads) WHERE rn = 1),
attached AS (
  SELECT b.account, b.page, b.pos, b.id AS repo_id, p.languages
  FROM batch b LEFT JOIN payload p
    ON p.run_date = b.run_date AND p.owner_login = b.owner_login AND p.repo_name = b.name),
exploded AS (
  SELECT repo_id, (SELECT d FROM run) AS snapshot_date, language_name, bytes FROM (
    SELECT repo_id, language_name, bytes,
           ROW_NUMBER() OVER (PARTITION BY repo_id, language_name ORDER BY account, page, pos) AS rn
    FROM (SELECT repo_id, account, page, pos,
                 unnest(map_keys(languages)) AS language_name, unnest(map_values(languages)) AS bytes
          FROM attached WHERE languages IS NOT NULL))
  WHERE rn = 1),
fresh AS (
  SELECT id AS repo_id, (SELECT d FROM run) AS snapshot_date, stargazers_count AS stars,
         forks_count AS forks, open_issues_count AS open_issues FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY account, page, pos) AS rn FROM batch)
  WHERE rn = 1),
current_metrics AS (
  SELECT DISTINCT ON (repo_id) repo_id, snapshot_date, stars, forks, open_issues
  FROM repo_snapshots ORDER BY repo_id, snapshot_date DESC),
current_languages AS (
  SELECT DISTINCT ON (repo_id, language_id) repo_id, language_id, bytes
  FROM language_snapshots ORDER BY repo_id, language_id, snapshot_date DESC),
carried AS (
  SELECT repo_id, (SELECT d FROM run) AS snapshot_date, stars, forks, open_issues
  FROM current_metrics WHERE repo_id NOT IN (SELECT repo_id FROM fresh)),
carried_languages AS (
  SELECT repo_id, (SELECT d FROM run) AS snapshot_date, language_id, bytes
  FROM current_languages WHERE repo_id NOT IN (SELECT repo_id FROM fresh)),
new_languages AS (
  SELECT CAST((SELECT COALESCE(MAX(language_id), 0) FROM languages)
              + ROW_NUMBER() OVER (ORDER BY language_name) AS BIGINT) AS language_id, language_name
  FROM (SELECT DISTINCT language_name FROM exploded
        WHERE language_name NOT IN (SELECT language_name FROM languages))),
resolved AS (
  SELECT e.repo_id, e.snapshot_date, l.language_id, e.bytes
  FROM exploded e
  JOIN (SELECT language_id, language_name FROM languages UNION ALL SELECT * FROM new_languages) l
    ON l.language_name = e.language_name),
hybrid AS (SELECT * FROM fresh UNION ALL SELECT * FROM carried),
hybrid_languages AS (SELECT * FROM resolved UNION ALL SELECT * FROM carried_languages),
scope AS (
  SELECT DISTINCT account FROM tracked_accounts WHERE account IS NOT NULL
  UNION ALL
  SELECT DISTINCT company_name FROM companies
  WHERE company_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tracked_accounts))
"""

REPO_LISTING_SCAN_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT run_date, account, page, pos, id, owner_id, owner_login, name, full_name, language,
       created_at, updated_at, stargazers_count, forks_count, open_issues_count
FROM records"""

VALIDATE_REPO_RECORDS_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT run_date, account, page, pos, id, reject_reason FROM validated"""

DEDUPE_LAST_WINS_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT run_date, id, account, page, pos FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_date, id ORDER BY account DESC, page DESC, pos DESC) AS rn
  FROM validated WHERE reject_reason IS NULL) WHERE rn = 1"""

DEDUPE_FIRST_WINS_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT run_date, id, account, page, pos, stargazers_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_date, id ORDER BY account, page, pos) AS rn
  FROM validated WHERE reject_reason IS NULL) WHERE rn = 1"""

CHANGED_SINCE_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT run_date, account, page, pos, id, updated_ts AS updated_at FROM batch"""

PROJECT_COMPANIES_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT owner_id AS company_id, owner_login AS company_name FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY owner_id ORDER BY account DESC, page DESC, pos DESC) AS rn
  FROM batch) WHERE rn = 1"""

PROJECT_REPOS_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT id, owner_id AS company_id, name, full_name, language,
       TRY_CAST(regexp_replace(created_at, 'Z$', '') AS TIMESTAMP) AS created_at, updated_ts AS updated_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY account DESC, page DESC, pos DESC) AS rn
      FROM batch) WHERE rn = 1"""

FRESH_REPO_SNAPSHOTS_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT * FROM fresh"

CHANGED_REPO_IDS_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT DISTINCT id AS repo_id FROM batch"

EXPLODE_LANGUAGES_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT * FROM exploded"

DISTINCT_LANGUAGES_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT DISTINCT language_name FROM exploded"

ACCOUNT_SCOPE_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT DISTINCT account FROM scope"

CURSOR_LOOKUP_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT a.account, s.last_run, strftime(s.last_run, '%Y-%m-%dT%H:%M:%S') AS since
FROM (SELECT DISTINCT account FROM scope) a LEFT JOIN ingestion_state s ON s.source = a.account"""

INSERT_LANGUAGES_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT * FROM new_languages"

RESOLVE_LANGUAGE_IDS_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT * FROM resolved"

CARRY_FORWARD_METRICS_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT * FROM carried"

CARRY_FORWARD_LANGUAGES_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT * FROM carried_languages"

HYBRID_REPO_SNAPSHOT_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT * FROM hybrid"

HYBRID_LANGUAGE_SNAPSHOT_SQL = f"WITH {LANDED_RECORDS_CTES} SELECT * FROM hybrid_languages"

INSERT_COMPANIES_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT company_id, company_name FROM (
  SELECT owner_id AS company_id, owner_login AS company_name,
         ROW_NUMBER() OVER (PARTITION BY owner_id ORDER BY account DESC, page DESC, pos DESC) AS rn
  FROM batch) WHERE rn = 1 AND company_id NOT IN (SELECT company_id FROM companies)"""

INSERT_REPOS_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT id, owner_id AS company_id, name, full_name, language,
       TRY_CAST(regexp_replace(created_at, 'Z$', '') AS TIMESTAMP) AS created_at, updated_ts AS updated_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY account DESC, page DESC, pos DESC) AS rn
      FROM batch) WHERE rn = 1 AND id NOT IN (SELECT id FROM repos)"""

INSERT_REPO_SNAPSHOTS_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT * FROM hybrid h
WHERE NOT EXISTS (SELECT 1 FROM repo_snapshots s WHERE s.repo_id = h.repo_id AND s.snapshot_date = h.snapshot_date)"""

INSERT_LANGUAGE_SNAPSHOTS_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT * FROM hybrid_languages h
WHERE NOT EXISTS (SELECT 1 FROM language_snapshots s WHERE s.repo_id = h.repo_id
                  AND s.snapshot_date = h.snapshot_date AND s.language_id = h.language_id)"""

DAILY_LOAD_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT DISTINCT * FROM repo_snapshots WHERE snapshot_date = (SELECT d FROM run)
UNION ALL
SELECT * FROM hybrid h
WHERE NOT EXISTS (SELECT 1 FROM repo_snapshots s WHERE s.repo_id = h.repo_id AND s.snapshot_date = h.snapshot_date)"""

UPSERT_CURSOR_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT source, last_run FROM ingestion_state WHERE source NOT IN (SELECT account FROM scope)
UNION ALL
SELECT DISTINCT account, CAST((SELECT d FROM run) AS TIMESTAMP) FROM scope"""

CHECK_MISSING_LANGUAGES_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT DISTINCT id AS repo_id FROM batch WHERE id NOT IN (SELECT repo_id FROM exploded)"""

CHECK_LOW_VOLUME_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT (SELECT d FROM run) AS run_date, COUNT(*) AS n, COUNT(*) < 5 AS is_low FROM hybrid"""

CHECK_PAYLOAD_SHAPE_SQL = """
SELECT DISTINCT run_date, account, page,
       CASE WHEN json_valid(body) THEN 'not_array' ELSE 'not_json' END AS reason
FROM listing_pages
WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END"""

CHECK_EMPTY_ACCOUNTS_SQL = f"""WITH {LANDED_RECORDS_CTES}
SELECT DISTINCT run_date, account FROM listing_pages p
WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.run_date = p.run_date AND r.account = p.account)"""
