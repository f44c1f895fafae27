"""Entry points of the form ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding one ``<table>.parquet`` per stored warehouse
table (``companies``, ``repos``, ``repo_snapshots``, ``languages``,
``language_snapshots``, ``ingestion_state``) and per landed input
(``listing_pages``, ``language_payloads``, ``tracked_accounts``).  The stored
tables are the history; the landed tables are what the coming daily runs
receive.  Jobs that write (loads, rewrites) never touch ``tables_dir``: they
build a warehouse on top of it under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.columns import iso_to_ntz
from .operators.latest import first_per_key, last_per_key
from .plans import activity, breaks, changes, periods
from .plans import analytics as A
from .plans import batch as B
from .plans import history as H
from .plans import load as L
from .plans import maintenance as M
from .plans import publish as P
from .plans import quality as Q
from .plans import recovery as R
from .plans import views as V
from .session import checkpoint_dir, scratch_path
from .sources import landed
from .sources.tables import TableDir
from .sources.warehouse import Warehouse


def _t(spark: SparkSession, tables_dir: str) -> TableDir:
    return TableDir(spark, tables_dir)


# -- the twelve views and their shared joins ------------------------------------


def repo_daily_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars per repository and snapshot date with the change since the previous snapshot."""
    t = _t(spark, tables_dir)
    return V.repo_daily_growth(t.table("repo_snapshots"))


def company_total_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total stars per company name and snapshot date over the whole history."""
    t = _t(spark, tables_dir)
    return V.company_total_stars(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def current_repo_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest metric snapshot of every repository."""
    return V.current_repo_metrics(_t(spark, tables_dir).table("repo_snapshots"))


def current_repo_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest bytes of every (repository, language) pair ever recorded."""
    return V.current_repo_languages(_t(spark, tables_dir).table("language_snapshots"))


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bytes per language across all repositories, largest first."""
    t = _t(spark, tables_dir)
    return V.top_languages(t.table("language_snapshots"), t.table("languages"))


def top_repos_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repository with its company and current stars, ordered by stars."""
    t = _t(spark, tables_dir)
    return V.top_repos_per_company(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def language_popularity_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bytes per company name and language."""
    t = _t(spark, tables_dir)
    return V.language_popularity_by_company(
        t.table("language_snapshots"), t.table("repos"), t.table("companies"), t.table("languages")
    )


def company_top_forked_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five most-forked repositories per company name."""
    t = _t(spark, tables_dir)
    return V.company_top_forked_repos(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def most_open_issues_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten repositories with the most current open issues."""
    t = _t(spark, tables_dir)
    return V.most_open_issues_repos(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def company_largest_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest repository name per company name by current bytes."""
    t = _t(spark, tables_dir)
    return V.company_largest_repos(t.table("language_snapshots"), t.table("repos"), t.table("companies"))


def repo_activity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stars + forks + open issues of every repository, largest first."""
    t = _t(spark, tables_dir)
    return V.repo_activity_score(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def company_language_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current languages per company name, most diverse first."""
    t = _t(spark, tables_dir)
    return V.company_language_diversity(t.table("language_snapshots"), t.table("repos"), t.table("companies"))


def join_repo_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct metric snapshot with its repository and company names."""
    t = _t(spark, tables_dir)
    return V.join_repo_company(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def join_language_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct language snapshot with its language name."""
    t = _t(spark, tables_dir)
    return V.join_language_name(t.table("language_snapshots"), t.table("languages"))


def latest_language_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository's current bytes as a map from language id to bytes."""
    return V.latest_language_map(_t(spark, tables_dir).table("language_snapshots"))


# -- landed input and one run date's batch ------------------------------------------
#
# The per-run queries work on the next run date the warehouse has not loaded:
# the earliest landed run date after the newest cursor.


def next_batch(spark: SparkSession, tables_dir: str) -> B.RunBatch:
    t = _t(spark, tables_dir)
    newest = t.table("ingestion_state").agg(F.max(F.to_date("last_run"))).first()[0]
    pages = t.pages()
    pending = pages.select("run_date")
    if newest is not None:
        pending = pending.filter(F.col("run_date") > F.lit(newest))
    run_date = pending.agg(F.min("run_date")).first()[0]
    if run_date is None:
        raise ValueError("no landed run date after the newest cursor")
    return B.RunBatch(t, pages, t.payloads(), t.accounts(), run_date)


def repo_listing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed listing record once, with page and position as arrival order."""
    return landed.repo_listing_scan(_t(spark, tables_dir).pages())


def language_payload_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One language map per run date, owner and repository: the latest fetch."""
    return landed.latest_payloads(_t(spark, tables_dir).payloads()).select(
        "run_date", "owner_login", "repo_name", "fetch_seq", "languages"
    )


def account_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account names a run processes: those given, else every stored company name."""
    t = _t(spark, tables_dir)
    return landed.account_scope(t.accounts(), t.table("companies"))


def _all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.validate_records(landed.repo_listing_scan(_t(spark, tables_dir).pages()))


def validate_repo_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record marked valid or rejected with its reason."""
    return _all_records(spark, tables_dir).select("run_date", "account", "page", "pos", "id", "reject_reason")


def dedupe_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last valid record per run date and repository id, as dimensions keep."""
    valid = _all_records(spark, tables_dir).filter(F.col("reject_reason").isNull())
    last = last_per_key(valid, ["run_date", "id"], [F.col(c) for c in landed.ARRIVAL_ORDER])
    return last.select("run_date", "id", "account", "page", "pos")


def dedupe_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first valid record per run date and repository id, as facts keep."""
    valid = _all_records(spark, tables_dir).filter(F.col("reject_reason").isNull())
    first = first_per_key(valid, ["run_date", "id"], [F.col(c) for c in landed.ARRIVAL_ORDER])
    return first.select("run_date", "id", "account", "page", "pos", "stargazers_count")


def changed_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next run date's valid records updated at or after their account's cursor."""
    return next_batch(spark, tables_dir).changed.select(
        "run_date", "account", "page", "pos", "id", iso_to_ntz(F.col("updated_at")).alias("updated_at")
    )


def project_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next run date's owners, one row per owner id, login of the last record."""
    return next_batch(spark, tables_dir).project_companies


def project_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next run date's repository rows, last record per id wins."""
    return next_batch(spark, tables_dir).project_repos


def fresh_repo_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next run date's fetched metrics, first record per repository wins."""
    return next_batch(spark, tables_dir).fresh_repo_snapshots


def attach_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch record of the next run date with its fetched language map."""
    return next_batch(spark, tables_dir).attach_languages


def explode_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next run date's fresh bytes per repository and language name."""
    return next_batch(spark, tables_dir).explode_languages


def distinct_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language names seen in the next run date's fetched maps."""
    return next_batch(spark, tables_dir).distinct_languages


def changed_repo_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository ids returned in the next run date's batch."""
    return next_batch(spark, tables_dir).changed_repo_ids


def cursor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scoped account's last run and its since text."""
    return next_batch(spark, tables_dir).cursor_lookup


def resolve_language_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next run date's fresh language rows with stored or new language ids."""
    return next_batch(spark, tables_dir).resolve_language_ids


def carry_forward_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest metrics of every stored repository absent from the batch, re-dated."""
    return next_batch(spark, tables_dir).carry_forward_metrics


def carry_forward_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bytes of every stored repository absent from the batch, re-dated."""
    return next_batch(spark, tables_dir).carry_forward_languages


def hybrid_repo_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next run date's full metric snapshot: fresh plus carried rows."""
    return next_batch(spark, tables_dir).hybrid_repo_snapshot


def hybrid_language_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next run date's full language snapshot: fresh plus carried rows."""
    return next_batch(spark, tables_dir).hybrid_language_snapshot


def check_missing_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch repositories whose language map is empty or missing (warning only)."""
    return next_batch(spark, tables_dir).missing_languages


def check_low_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the next run date's full metric snapshot has fewer than five rows."""
    return next_batch(spark, tables_dir).low_volume()


def check_payload_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages whose body is not a complete JSON array, with the reason."""
    return B.page_problems(_t(spark, tables_dir).pages())


def check_empty_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run dates and accounts whose listing returned no record at all."""
    pages = _t(spark, tables_dir).pages()
    with_records = landed.parse_listing_records(pages).select("run_date", "account").distinct()
    return pages.select("run_date", "account").distinct().join(with_records, ["run_date", "account"], "left_anti")


# -- loads into a warehouse built on the tables ------------------------------------------
#
# These jobs write.  They never touch ``tables_dir``: each builds a new
# warehouse under the session's checkpoint folder, seeded by ``tables_dir``.


def seeded_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> Warehouse:
    return Warehouse(spark, root or scratch_path(spark, "warehouse"), seed_dir=tables_dir)


def _load_next(spark: SparkSession, tables_dir: str, root: str | None = None):
    t = _t(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir, root)
    run_date = L.pending_run_dates(wh, t.pages())[0]
    result = L.load_run_date(wh, t.pages(), t.payloads(), t.accounts(), run_date)
    return wh, result


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the next run date into a warehouse seeded by the tables; returns its metric rows."""
    wh, result = _load_next(spark, tables_dir)
    return (
        wh.table("repo_snapshots")
        .filter(F.col("snapshot_date") == F.lit(result.run_date))
        .dropDuplicates(["repo_id", "snapshot_date"])
    )


def _appended(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Appends the next run date's new rows to one table alone, and returns them."""
    batch = next_batch(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir)
    run = wh.begin("insert", batch.run_date)
    run.append(table, getattr(batch, f"insert_{table}"))
    run.commit()
    return wh.run_rows(table, run.run_id)


def insert_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the next run date's companies that are not stored yet; returns them."""
    return _appended(spark, tables_dir, "companies")


def insert_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the next run date's repositories that are not stored yet; returns them."""
    return _appended(spark, tables_dir, "repos")


def insert_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the next run date's new language names with new ids; returns them."""
    return _appended(spark, tables_dir, "languages")


def insert_repo_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the next run date's full metric snapshot, stored keys left out; returns the new rows."""
    return _appended(spark, tables_dir, "repo_snapshots")


def insert_language_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the next run date's full language snapshot, stored keys left out; returns the new rows."""
    return _appended(spark, tables_dir, "language_snapshots")


def upsert_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves every requested account's cursor to the next run date; returns all cursors."""
    batch = next_batch(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir)
    run = wh.begin("cursors", batch.run_date)
    run.replace("ingestion_state", batch.new_cursors)
    run.commit()
    return wh.table("ingestion_state")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the next run date; returns its stored summary row."""
    wh, _ = _load_next(spark, tables_dir)
    return L.summary_frame(wh).drop("published")


def load_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays every landed run date; returns each run's outcome, warnings, start and duration."""
    t = _t(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir)
    L.replay(wh, t.pages(), t.payloads(), t.accounts())
    return L.monitor_frame(wh)


def replay_landed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every landed run date in order; returns the resulting metric history."""
    t = _t(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir)
    L.replay(wh, t.pages(), t.payloads(), t.accounts())
    return wh.table("repo_snapshots").dropDuplicates(["repo_id", "snapshot_date"])


def incremental_current_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the current metrics of the history, then replays every landed run date; returns the stored table."""
    t = _t(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir)
    L.keep_current_tables(wh)
    L.replay(wh, t.pages(), t.payloads(), t.accounts())
    return wh.table("current_repo_metrics")


# -- reports over the history ------------------------------------------------------------


def star_growth_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth leaders of the calendar month holding the newest stored snapshot."""
    t = _t(spark, tables_dir)
    snaps = t.table("repo_snapshots")
    newest = snaps.agg(F.max("snapshot_date")).first()[0]
    start, end = A.month_of(newest)
    return A.star_growth_leaders(snaps, t.table("repos"), t.table("companies"), start, end)


def language_bytes_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: bytes at the start and end of the newest snapshot's month, and the change."""
    t = _t(spark, tables_dir)
    newest = t.table("repo_snapshots").agg(F.max("snapshot_date")).first()[0]
    start, end = A.month_of(newest)
    return A.language_bytes_growth(t.table("language_snapshots"), t.table("languages"), start, end)


def company_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company name and day: repositories and totals of stars, forks, issues."""
    t = _t(spark, tables_dir)
    return A.company_daily_rollup(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def language_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's share of all recorded bytes on each snapshot date."""
    t = _t(spark, tables_dir)
    return A.language_share_trend(t.table("language_snapshots"), t.table("languages"))


def snapshot_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository: first and last snapshot dates and missing days between."""
    return A.snapshot_gap_report(_t(spark, tables_dir).table("repo_snapshots"))


def stale_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories whose metrics have not changed for thirty days or more."""
    return A.stale_repositories(_t(spark, tables_dir).table("repo_snapshots"))


def repo_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repository's daily rank by stars within its company name."""
    t = _t(spark, tables_dir)
    return A.repo_rank_history(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def weekly_company_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star growth per company name within each Monday-started week."""
    t = _t(spark, tables_dir)
    return A.weekly_company_growth(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def company_activity_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies ranked per week by how much the activity score of their repositories grew."""
    t = _t(spark, tables_dir)
    return A.company_activity_leaders(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def star_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repository's stars a week after the newest stored run date."""
    return A.star_forecast(_t(spark, tables_dir).table("repo_snapshots"))


def primary_language_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories whose stored language differs from their largest current one."""
    t = _t(spark, tables_dir)
    return A.primary_language_drift(t.table("repos"), t.table("language_snapshots"), t.table("languages"))


def language_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each language first appeared and how many repositories use it now."""
    t = _t(spark, tables_dir)
    return A.language_first_seen(t.table("language_snapshots"), t.table("languages"))


def star_growth_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star growth by company, primary language and month, with every subtotal."""
    t = _t(spark, tables_dir)
    return A.star_growth_totals(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def languages_used_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of languages that repositories combine, and how much more often than chance."""
    t = _t(spark, tables_dir)
    checkpoint_dir(spark)
    return A.languages_used_together(t.table("language_snapshots"), t.table("languages"))


def star_growth_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a repository's star growth lastingly sped up or slowed down."""
    return breaks.star_growth_breaks(_t(spark, tables_dir).table("repo_snapshots"))


def active_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores a summary of each company's active repositories per day; returns how many
    different ones changed within 7, 30 and 90 days, from these summaries alone."""
    wh = seeded_warehouse(spark, tables_dir)
    activity.store_activity(wh)
    return activity.active_repositories(wh.table("daily_activity"))


def company_history_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays every landed run date; returns company totals per day by the owner and login of that day."""
    names, logins = repo_name_history(spark, tables_dir), company_login_history(spark, tables_dir)
    return H.company_history_by_owner(_replayed(spark, tables_dir).table("repo_snapshots"), names, logins)


def new_repos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories each company name started tracking on each date."""
    t = _t(spark, tables_dir)
    return A.new_repos_per_day(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


def approx_company_language_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct current languages per company name."""
    t = _t(spark, tables_dir)
    return A.approx_company_language_diversity(t.table("language_snapshots"), t.table("repos"), t.table("companies"))


def approx_star_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current stars per company."""
    t = _t(spark, tables_dir)
    return A.approx_star_quantiles(t.table("repo_snapshots"), t.table("repos"), t.table("companies"))


# -- integrity checks ---------------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required warehouse column."""
    return Q.check_not_null(_t(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one warehouse row."""
    return Q.check_unique_keys(_t(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse references that point to no parent row."""
    return Q.check_foreign_keys(_t(spark, tables_dir))


def integrity_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate of every landed run date, each with the cursors that the earlier ones left."""
    t = _t(spark, tables_dir)
    dates = [r.run_date for r in t.pages().select("run_date").distinct().collect()]
    return Q.integrity_gates(t, t.pages(), t.payloads(), t.accounts(), dates)


def quarantine_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the quarantine of every landed run date to its own table and reads it back."""
    wh = seeded_warehouse(spark, tables_dir)
    run = wh.begin("quarantine")
    run.append("quarantine", Q.quarantine_all(_t(spark, tables_dir).pages()))
    run.commit()
    return wh.table("quarantine")


# -- name and arrival history ----------------------------------------------------------------


def _history_start(t: TableDir):
    return t.table("repo_snapshots").agg(F.min("snapshot_date")).first()[0]


def repo_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each repository's name and owner over time."""
    t = _t(spark, tables_dir)
    return H.repo_name_history(t.table("repos"), t.table("repo_snapshots"), t.pages(), _history_start(t))


def company_login_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each company's login over time."""
    t = _t(spark, tables_dir)
    return H.company_login_history(t.table("companies"), t.pages(), _history_start(t))


def repo_transfer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories that moved to another company, from stored first owners and landed listings."""
    return H.repo_transfers(repo_name_history(spark, tables_dir))


def account_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and account: pages, bad pages, records, rejects, repositories and late pages."""
    return Q.account_coverage(_t(spark, tables_dir).pages())


def late_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages that landed after the next run date's first page."""
    return H.late_page_report(_t(spark, tables_dir).pages())


# -- warehouse upkeep ------------------------------------------------------------------------


def warehouse_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates absent tables of a warehouse seeded by ``tables_dir`` and lists the columns of all."""
    wh = seeded_warehouse(spark, tables_dir)
    M.bootstrap(wh)
    return M.stored_columns(wh)


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the twelve views by name over the stored tables and counts their rows through SQL."""
    M.register_views(spark, _t(spark, tables_dir))
    return M.view_row_counts(spark)


def committed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the next run date and reports per table the rows that readers see, and
    those on disk that no committed run wrote, which they never see."""
    wh, _ = _load_next(spark, tables_dir)
    return M.read_audit(wh)


def dedupe_history_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites both fact tables without repeated rows; returns the new metric table."""
    wh = seeded_warehouse(spark, tables_dir)
    M.dedupe_history_copies(wh)
    return wh.table("repo_snapshots")


def partition_fact_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites both fact tables laid out by date; returns rows per date."""
    return M.partition_fact_tables(seeded_warehouse(spark, tables_dir))


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores both fact tables as periods of equal values; returns those of the metrics."""
    rows = periods.compact_history(seeded_warehouse(spark, tables_dir))
    return rows.select("repo_id", "valid_from", "valid_to", "stars", "forks", "open_issues", "run_dates")


def refresh_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings companies and repositories up to their newest landed names, owners and metadata."""
    return M.refresh_dimensions(seeded_warehouse(spark, tables_dir), _t(spark, tables_dir).pages())


def backfill_missed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills the days without a run in both fact tables; returns the metric rows added."""
    return M.backfill_missed_dates(seeded_warehouse(spark, tables_dir))


def remove_account(spark: SparkSession, tables_dir: str, company_id: int = 19999001) -> DataFrame:
    """Deletes everything stored about one company; returns the rows removed and kept per table."""
    return M.remove_account(seeded_warehouse(spark, tables_dir), company_id)


def _replayed(spark: SparkSession, tables_dir: str) -> Warehouse:
    t = _t(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir)
    L.replay(wh, t.pages(), t.payloads(), t.accounts())
    return wh


def undo_last_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays every landed run date and takes the last published one back; returns what changed per table."""
    return R.undo_last_run(_replayed(spark, tables_dir))


def reload_failed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays every landed run date, then loads those that failed from their usable
    part and corrects the later ones; returns the resulting metric history."""
    t, wh = _t(spark, tables_dir), _replayed(spark, tables_dir)
    R.reload_failed_dates(wh, t.pages(), t.payloads(), t.accounts())
    return wh.table("repo_snapshots").dropDuplicates(["repo_id", "snapshot_date"])


def recover_lost_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays every landed run date, then sets cursors back where pages were lost; returns those accounts."""
    t, wh = _t(spark, tables_dir), _replayed(spark, tables_dir)
    return R.recover_lost_pages(wh, t.table("page_manifest"), t.pages())


def materialize_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the twelve views over the history and replays every landed run date, each
    bringing them up to date; returns each view's rows and the sum of its last column."""
    t = _t(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir)
    P.store_views(wh)
    L.replay(wh, t.pages(), t.payloads(), t.accounts())
    return P.stored_view_totals(wh)


def change_feed(spark: SparkSession, tables_dir: str, company_id: int = 19999001) -> DataFrame:
    """Replays every landed run date and removes one company; returns what each publish changed per repository."""
    t = _t(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir)
    changes.start_log(wh)
    L.replay(wh, t.pages(), t.payloads(), t.accounts())
    M.remove_account(wh, company_id)
    return changes.change_log(wh)


def rerun_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interrupts the next run date's load between table writes, checks readers saw
    nothing of it, reruns it, and returns that date's metric rows."""
    t = _t(spark, tables_dir)
    wh = seeded_warehouse(spark, tables_dir)
    run_date = L.pending_run_dates(wh, t.pages())[0]
    M.recovery_drill(wh, t.pages(), t.payloads(), t.accounts(), run_date)
    return (
        wh.table("repo_snapshots")
        .filter(F.col("snapshot_date") == F.lit(run_date))
        .dropDuplicates(["repo_id", "snapshot_date"])
    )
