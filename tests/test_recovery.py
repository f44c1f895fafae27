"""Withdrawn runs, reloaded dates, lost pages and stored views, over whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starledger import jobs
from starledger.plans import load as L
from starledger.plans import recovery as R
from starledger.schemas import WAREHOUSE_TABLES

from .conftest import duck


def rows(df):
    return sorted(map(tuple, df.distinct().collect()), key=str)


def tables(wh, names=WAREHOUSE_TABLES):
    return {t: rows(wh.table(t)) for t in names}


def landed(spark, tables_dir):
    t = jobs._t(spark, tables_dir)
    return t.pages(), t.payloads(), t.accounts()


def test_undo_without_a_run_is_refused(spark, small_dir):
    with pytest.raises(ValueError):
        R.undo_last_run(jobs.seeded_warehouse(spark, small_dir))


def test_reload_equals_a_replay_without_the_unusable_rows(spark, odd_dir):
    pages, payloads, accounts = landed(spark, odd_dir)
    wh = jobs.seeded_warehouse(spark, odd_dir)
    results = L.replay(wh, pages, payloads, accounts, L.pending_run_dates(wh, pages)[2:5])
    failed = [r.run_date for r in results if not r.published]
    old, dates = tables(wh), [r.run_date for r in results]
    assert failed == R.failed_dates(wh) != []
    R.reload_failed_dates(wh, pages, payloads, accounts)
    new = tables(wh)

    # The same pages with every unusable one, and every record without a name, cut out of the text.
    spoilt = F.col("run_date").isin(failed)
    usable = pages.filter(~spoilt | F.json_array_length("body").isNotNull())
    items = F.from_json("body", "array<string>")
    named = F.filter(items, lambda r: F.get_json_object(r, "$.name").isNotNull() & F.get_json_object(r, "$.full_name").isNotNull())
    usable = usable.withColumn("body", F.when(spoilt, F.concat(F.lit("["), F.array_join(named, ","), F.lit("]"))).otherwise(F.col("body")))
    clean = jobs.seeded_warehouse(spark, odd_dir)
    L.replay(clean, usable, payloads, accounts, dates)
    want = tables(clean)
    names = {i: n for i, n in want["languages"]}
    own = {i: n for i, n in new["languages"]}
    assert set(old["languages"]) <= set(new["languages"])
    by_name = lambda facts, by: sorted(((r, d, by.get(i, i), b) for r, d, i, b in facts), key=str)
    assert by_name(new["language_snapshots"], own) == by_name(want["language_snapshots"], names)
    for t in ("companies", "repos", "repo_snapshots", "ingestion_state"):
        assert new[t] == want[t], t
    assert {r[1] for r in new["repo_snapshots"]} >= set(dates)
    assert not wh.table("quarantine").filter("reason IN ('bad_page', 'missing_name')").isEmpty()
    assert R.reload_failed_dates(wh, pages, payloads, accounts) == [] and tables(wh) == new


def test_lost_pages_set_their_cursors_back(spark, small_dir):
    given = landed(spark, small_dir)
    wh = jobs.seeded_warehouse(spark, small_dir)
    cursors = {}
    for day in L.pending_run_dates(wh, given[0]):
        cursors[day] = dict(tables(wh)["ingestion_state"])
        L.load_run_date(wh, *given, day)
    con = duck(small_dir)
    con.execute(f"CREATE VIEW page_manifest AS FROM '{small_dir}/page_manifest.parquet'")
    lost = con.sql(
        "SELECT account, min(run_date), count(*), sum(records)::BIGINT FROM (SELECT DISTINCT * FROM page_manifest) m WHERE NOT EXISTS (FROM listing_pages p WHERE "
        "p.run_date = m.run_date AND p.account = m.account AND p.page = m.page AND sha256(p.body) = m.body_sha256) GROUP BY ALL"
    ).fetchall()
    assert lost
    before = dict(tables(wh)["ingestion_state"])
    want = {(*r, cursors[r[1]].get(r[0])) for r in lost}
    manifest = jobs._t(spark, small_dir).table("page_manifest")
    assert {tuple(r) for r in R.recover_lost_pages(wh, manifest, given[0]).collect()} == want
    assert dict(tables(wh)["ingestion_state"]) == before | {r[0]: r[4] for r in want}
