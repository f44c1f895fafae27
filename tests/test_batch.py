"""Batch steps of one run date and the load's inserts, against plain SQL on DuckDB."""

from __future__ import annotations

import pytest

from starledger import jobs
from starledger.plans import batch as B

from .conftest import assert_same, duck

PURE = {
    "repo_listing_scan": B.REPO_LISTING_SCAN_SQL,
    "validate_repo_records": B.VALIDATE_REPO_RECORDS_SQL,
    "dedupe_last_wins": B.DEDUPE_LAST_WINS_SQL,
    "dedupe_first_wins": B.DEDUPE_FIRST_WINS_SQL,
    "changed_since": B.CHANGED_SINCE_SQL,
    "project_companies": B.PROJECT_COMPANIES_SQL,
    "project_repos": B.PROJECT_REPOS_SQL,
    "fresh_repo_snapshots": B.FRESH_REPO_SNAPSHOTS_SQL,
    "changed_repo_ids": B.CHANGED_REPO_IDS_SQL,
    "explode_languages": B.EXPLODE_LANGUAGES_SQL,
    "distinct_languages": B.DISTINCT_LANGUAGES_SQL,
    "account_scope": B.ACCOUNT_SCOPE_SQL,
    "cursor_lookup": B.CURSOR_LOOKUP_SQL,
    "resolve_language_ids": B.RESOLVE_LANGUAGE_IDS_SQL,
    "carry_forward_metrics": B.CARRY_FORWARD_METRICS_SQL,
    "carry_forward_languages": B.CARRY_FORWARD_LANGUAGES_SQL,
    "hybrid_repo_snapshot": B.HYBRID_REPO_SNAPSHOT_SQL,
    "hybrid_language_snapshot": B.HYBRID_LANGUAGE_SNAPSHOT_SQL,
    "check_missing_languages": B.CHECK_MISSING_LANGUAGES_SQL,
    "check_low_volume": B.CHECK_LOW_VOLUME_SQL,
    "check_payload_shape": B.CHECK_PAYLOAD_SHAPE_SQL,
    "check_empty_accounts": B.CHECK_EMPTY_ACCOUNTS_SQL,
}

WRITING = {
    "insert_companies": B.INSERT_COMPANIES_SQL,
    "insert_repos": B.INSERT_REPOS_SQL,
    "insert_languages": B.INSERT_LANGUAGES_SQL,
    "insert_repo_snapshots": B.INSERT_REPO_SNAPSHOTS_SQL,
    "insert_language_snapshots": B.INSERT_LANGUAGE_SNAPSHOTS_SQL,
    "daily_load": B.DAILY_LOAD_SQL,
    "upsert_cursor": B.UPSERT_CURSOR_SQL,
}


@pytest.mark.parametrize("name", sorted(PURE))
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_batch_step_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, tables_dir)
    want = duck(tables_dir).sql(PURE[name]).fetchall()
    assert_same(got, want)


@pytest.mark.parametrize("name", sorted(WRITING))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_writes_match_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, tables_dir)
    want = duck(tables_dir).sql(WRITING[name]).fetchall()
    assert_same(got, want)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_records_get_the_languages_fetched_last(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    t = jobs._t(spark, tables_dir)
    newest = {}
    for p in t.payloads().collect():
        key = (p.run_date, p.owner_login, p.repo_name)
        if key not in newest or p.fetch_seq > newest[key][0]:
            newest[key] = (p.fetch_seq, p.languages)
    scanned = jobs.language_payload_scan(spark, tables_dir).collect()
    assert {tuple(r[:3]): (r.fetch_seq, r.languages) for r in scanned} == newest and len(scanned) == len(newest)
    batch = jobs.next_batch(spark, tables_dir)
    want = {(r.account, r.page, r.pos): (r.id, newest.get((batch.run_date, r.owner_login, r.name), (0, None))[1]) for r in batch.changed.collect()}
    attached = jobs.attach_languages(spark, tables_dir).collect()
    assert {(r.account, r.page, r.pos): (r.repo_id, r.languages) for r in attached} == want and len(attached) == len(want)


def test_full_snapshots_of_a_new_date_are_added_as_they_are(spark, small_dir):
    batch = jobs.next_batch(spark, small_dir)
    assert batch.insert_repo_snapshots is batch.hybrid_repo_snapshot
    assert batch.insert_language_snapshots is batch.hybrid_language_snapshot
    pairs = batch.next_current_languages.select("repo_id", "language_id")
    assert pairs.count() == pairs.distinct().count()
