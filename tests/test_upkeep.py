"""Backfilled days, refreshed dimensions and removed accounts, over whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans import maintenance as M
from starledger.plans.batch import validate_records
from starledger.sources.landed import repo_listing_scan

from .conftest import assert_same, duck


def rows(df):
    return sorted(df.distinct().collect(), key=str)


def test_backfill_repeats_the_latest_earlier_bytes(spark, small_dir):
    want = duck(small_dir).sql(
        "WITH l AS (SELECT DISTINCT * FROM language_snapshots), d AS (SELECT DISTINCT repo_id, snapshot_date FROM repo_snapshots), "
        "r AS (SELECT repo_id, min(snapshot_date) a, max(snapshot_date) z FROM d GROUP BY 1), "
        "g AS (SELECT repo_id, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS snapshot_date FROM r EXCEPT SELECT * FROM d) "
        "SELECT g.repo_id, g.snapshot_date, language_id, arg_max(bytes, l.snapshot_date) FROM g JOIN l ON l.repo_id = g.repo_id AND l.snapshot_date < g.snapshot_date "
        "WHERE NOT EXISTS (FROM l k WHERE k.repo_id = g.repo_id AND k.snapshot_date = g.snapshot_date AND k.language_id = l.language_id) GROUP BY ALL"
    ).fetchall()
    wh = jobs.seeded_warehouse(spark, small_dir)
    M.backfill_missed_dates(wh)
    added = wh.run_rows("language_snapshots", wh.runs()[-1].run_id)
    assert_same(added.select("repo_id", "snapshot_date", "language_id", "bytes"), want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_refresh_takes_the_newest_record_and_settles(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    wh, pages = jobs.seeded_warehouse(spark, tables_dir), jobs._t(spark, tables_dir).pages()
    stored = {r.id: r for r in wh.table("repos").collect()}
    newest = {}
    for r in sorted(validate_records(repo_listing_scan(pages)).collect(), key=lambda r: (r.run_date, r.account.encode(), r.page, r.pos)):
        if r.reject_reason is None and r.name is not None and r.full_name is not None:
            newest[r.id] = r
    first = M.refresh_dimensions(wh, pages).collect()
    assert {r.id for r in first} == stored.keys() | newest.keys() and len(first) == len({r.id for r in first})
    for r in first:
        want = newest.get(r.id)
        assert (r.company_id, r.full_name) == ((want.owner_id, want.full_name) if want else (stored[r.id].company_id, stored[r.id].full_name))
    assert sorted(first, key=str) == rows(M.refresh_dimensions(wh, pages))


def test_removed_account_is_gone_everywhere_and_only_once(spark, small_dir):
    wh = jobs.seeded_warehouse(spark, small_dir)
    company = wh.table("repos").groupBy("company_id").count().orderBy(F.desc("count")).first().company_id
    own = {r.id for r in wh.table("repos").filter(F.col("company_id") == company).collect()}
    facts = wh.table("repo_snapshots").collect()
    report = {r.table_name: r for r in M.remove_account(wh, company).collect()}
    assert report["repos"].removed == len(own) > 0
    assert report["repo_snapshots"].removed == sum(r.repo_id in own for r in facts)
    assert sorted(wh.table("repo_snapshots").collect(), key=str) == sorted((r for r in facts if r.repo_id not in own), key=str)
    assert report["languages"].removed == 0
    assert all(r.removed == 0 for r in M.remove_account(wh, company).collect())
