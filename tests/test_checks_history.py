"""Integrity checks, name histories and warehouse upkeep against plain SQL on DuckDB,
plus the laws the warehouse promises: reruns change nothing, failed loads stay invisible."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans import batch as B
from starledger.plans import load as L
from starledger.plans import maintenance as M

from .conftest import assert_same, duck


def test_check_not_null_lists_every_required_column(spark, small_dir):
    assert jobs.check_not_null(spark, small_dir).count() == 17


def test_publish_views_counts_each_view_by_name(spark, small_dir):
    counts = {r.view_name: r.row_count for r in jobs.publish_views(spark, small_dir).collect()}
    assert len(counts) == 12
    for name, n in counts.items():
        assert spark.sql(f"SELECT COUNT(*) FROM {name}").first()[0] == n
        assert getattr(jobs, name)(spark, small_dir).count() == n


def test_integrity_gate_fails_only_the_malformed_date(spark, mid_dir):
    gates = {str(r.run_date): r for r in jobs.integrity_gate(spark, mid_dir).collect()}
    assert len(gates) == 7
    assert not gates["2027-01-04"].passed and gates["2027-01-04"].bad_pages >= 1
    assert all(g.passed for d, g in gates.items() if d != "2027-01-04")


def test_bootstrap_creates_absent_tables_once_and_keeps_rows(spark, small_dir, tmp_path):
    from starledger.schemas import WAREHOUSE_TABLES
    from starledger.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "empty"))
    assert sorted(M.bootstrap(wh)) == sorted(WAREHOUSE_TABLES)
    assert all(wh.has_table(t) and wh.table(t).isEmpty() for t in WAREHOUSE_TABLES)
    assert M.bootstrap(wh) == []
    assert_same(M.stored_columns(wh), duck(small_dir).sql(M.WAREHOUSE_BOOTSTRAP_SQL).fetchall())
    seeded = jobs.seeded_warehouse(spark, small_dir)
    before = M.fingerprint(seeded)
    assert M.bootstrap(seeded) == [] and M.fingerprint(seeded) == before


def test_load_monitor_reports_every_landed_date(spark, small_dir):
    pages = duck(small_dir)
    runs = {r.run_date: r for r in jobs.load_monitor(spark, small_dir).collect()}
    assert {d for (d,) in pages.sql("SELECT DISTINCT run_date FROM listing_pages").fetchall()} == set(runs)
    empty = dict(pages.sql(f"SELECT run_date, COUNT(*) FROM ({B.CHECK_EMPTY_ACCOUNTS_SQL}) GROUP BY 1").fetchall())
    rejected = dict(pages.sql(
        f"SELECT run_date, COUNT(*) FROM ({B.VALIDATE_REPO_RECORDS_SQL}) WHERE reject_reason IS NOT NULL GROUP BY 1"
    ).fetchall())
    gates = {r.run_date: r.passed for r in jobs.integrity_gate(spark, small_dir).collect()}
    for day, run in runs.items():
        assert run.published == gates[day]
        assert (run.empty_accounts, run.rejected_records) == (empty.get(day, 0), rejected.get(day, 0))
        assert run.duration_seconds > 0 and not run.low_volume


def test_rerun_after_failure_equals_one_clean_run(spark, small_dir):
    clean = jobs.daily_load(spark, small_dir)
    rerun = jobs.rerun_after_failure(spark, small_dir)
    assert_same(rerun, clean.collect())


def test_readers_see_nothing_of_an_interrupted_load(spark, small_dir):
    t, wh = jobs._t(spark, small_dir), jobs.seeded_warehouse(spark, small_dir)
    given = t.pages(), t.payloads(), t.accounts()
    first, second = L.pending_run_dates(wh, given[0])[:2]
    L.load_run_date(wh, *given, first)
    before = M.fingerprint(wh)
    with pytest.raises(M.Interrupted):
        L.load_run_date(wh, *given, second, on_written=M.interrupt_after(5), parallel=False)
    wh.refresh()
    assert M.fingerprint(wh) == before and len(before) == 6
    audit = {r.table_name: r for r in M.read_audit(wh).collect()}
    assert {t: r.committed_rows for t, r in audit.items()} == {t: n for t, (n, _) in before.items()}
    assert audit["repo_snapshots"].uncommitted_rows > 0


def test_committed_read_finds_nothing_left_over(spark, small_dir):
    audit = jobs.committed_read(spark, small_dir).collect()
    assert len(audit) == 6 and all(r.uncommitted_rows == 0 for r in audit)


def test_bootstrap_refuses_other_columns(spark, tmp_path):
    spark.createDataFrame([("a", 1)], "source string, last_run int").write.parquet(f"{tmp_path}/ingestion_state.parquet")
    with pytest.raises(ValueError, match="last_run timestamp_ntz"):
        M.bootstrap(jobs.seeded_warehouse(spark, str(tmp_path)))


def test_partition_keeps_row_multisets(spark, mid_dir):
    wh = jobs.seeded_warehouse(spark, mid_dir)
    before = wh.table("language_snapshots").groupBy(*wh.table("language_snapshots").columns).count()
    M.partition_fact_tables(wh)
    after = wh.table("language_snapshots").groupBy(*wh.table("language_snapshots").columns).count()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert wh.table("repo_snapshots").filter(F.col("snapshot_date").isNull()).count() == 0
