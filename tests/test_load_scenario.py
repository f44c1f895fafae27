"""Six daily loads in sequence on a warehouse that starts empty.

The listing bodies and language maps below are made up for the test.  Each
run sees only its own pages.  Repositories 11-13 belong to acme (company 1)
and 21 to birch (company 2); ``updated_at`` is 01:00 on the run date, so the
cursor filter keeps every record.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from starledger.plans import load as L
from starledger.plans.maintenance import fingerprint
from starledger.schemas import LANGUAGE_PAYLOADS, LISTING_PAGES, TRACKED_ACCOUNTS
from starledger.sources.warehouse import Warehouse


def d(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def record(repo_id, name, owner, stars, forks, issues, day):
    owner_obj = {"id": {"acme": 1, "birch": 2}[owner], "login": owner, "type": "Organization"}
    return {
        "id": repo_id, "name": name, "full_name": f"{owner}/{name}", "owner": owner_obj, "language": None,
        "created_at": "2023-05-01T08:00:00Z", "updated_at": f"{day.isoformat()}T01:00:00Z",
        "stargazers_count": stars, "forks_count": forks, "open_issues_count": issues,
        "description": "  padded text ✨  ",
    }


class Scenario:
    def __init__(self, spark, root):
        self.spark = spark
        self.wh = Warehouse(spark, root)

    def run(self, day, accounts, listings, maps):
        """listings: account -> list of records; maps: (owner, name) -> {language: bytes}."""
        ts = dt.datetime.combine(day, dt.time(2, 0), tzinfo=dt.timezone.utc)
        pages = []
        for account in sorted(set(accounts) | set(listings)):
            recs = listings.get(account, [])
            if recs:
                pages.append((day, account, 1, ts, json.dumps(recs)))
            pages.append((day, account, 2 if recs else 1, ts, "[]"))
        payloads = [(day, o, n, i + 1, ts, m) for i, ((o, n), m) in enumerate(maps.items())]
        return L.load_run_date(
            self.wh,
            self.spark.createDataFrame(pages, LISTING_PAGES),
            self.spark.createDataFrame(payloads, LANGUAGE_PAYLOADS),
            self.spark.createDataFrame([(a,) for a in accounts], TRACKED_ACCOUNTS),
            day,
        )

    def rows(self, table, day=None):
        df = self.wh.table(table)
        if day is not None:
            df = df.filter(F.col("snapshot_date") == F.lit(day))
        return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    s = Scenario(spark, str(tmp_path_factory.mktemp("warehouse")))
    results = []
    # run 1: two accounts, two valid records and four rejects (made-up bad records)
    bad = [
        {**record(31, "x", "acme", 1, 1, 1, d(1)), "id": None},
        {**record(32, "y", "acme", 1, 1, 1, d(1)), "id": 0},
        {**record(33, "z", "acme", 1, 1, 1, d(1)), "owner": None},
        {**record(34, "w", "acme", 1, 1, 1, d(1)), "owner": {}},
    ]
    results.append(s.run(d(1), ["acme", "birch"], {
        "acme": [record(11, "anvil", "acme", 10, 4, 1, d(1))] + bad,
        "birch": [record(21, "anvil", "birch", 20, 1, 6, d(1))],
    }, {("acme", "anvil"): {"C": 100, "Python": 500}, ("birch", "anvil"): {"Python": 300}}))
    results.append(s.run(d(2), ["acme"], {"acme": [record(11, "anvil2", "acme", 15, 5, 2, d(2))]},
                         {("acme", "anvil2"): {"Python": 600}}))
    results.append(s.run(d(2), ["acme"], {"acme": [record(11, "anvil2", "acme", 99, 5, 2, d(2))]},
                         {("acme", "anvil2"): {"Python": 700, "Go": 50}}))
    results.append(s.run(d(4), [], {}, {}))
    results.append(s.run(d(5), ["acme"], {"acme": [record(12, "bolt", "acme", 7, 8, 11, d(5)),
                                                   record(12, "bolt2", "acme", 8, 8, 11, d(5))]},
                         {("acme", "bolt"): {"Go": 650}, ("acme", "bolt2"): {"Go": 660, "C": 5}}))
    before = fingerprint(s.wh)
    results.append(s.run(d(6), ["acme"], {"acme": [record(13, "cog", "acme", 6, 7, 10, d(6))]},
                         {("acme", "cog"): {}}))
    return s, results, before


def summary(r):
    keys = ["accounts", "changed_repos", "metric_rows", "language_rows", "languages_seen",
            "metric_rows_added", "language_rows_added"]
    return tuple(r.summary[k] for k in keys)


def test_run_summaries(scenario):
    _, results, _ = scenario
    assert all(r.published for r in results)
    assert [summary(r) for r in results] == [
        (2, 2, 2, 3, 2, 2, 3),
        (1, 1, 2, 2, 1, 2, 2),
        (1, 1, 2, 3, 2, 0, 1),
        (2, 0, 2, 4, 0, 2, 4),
        (1, 1, 3, 6, 2, 3, 6),
        (1, 1, 4, 6, 0, 4, 6),
    ]


def test_language_ids_follow_name_order_and_never_change(scenario):
    s, _, _ = scenario
    assert s.rows("languages") == [(1, "C"), (2, "Python"), (3, "Go")]


def test_dimensions_keep_first_values(scenario):
    s, _, _ = scenario
    repos = {r[0]: r[2] for r in s.rows("repos")}
    assert repos == {11: "anvil", 12: "bolt2", 13: "cog", 21: "anvil"}
    assert s.rows("companies") == [(1, "acme"), (2, "birch")]


def test_same_day_rerun_only_adds_new_keys(scenario):
    s, _, _ = scenario
    assert s.rows("repo_snapshots", d(2)) == [(11, d(2), 15, 5, 2), (21, d(2), 20, 1, 6)]
    assert s.rows("language_snapshots", d(2)) == [(11, d(2), 2, 600), (11, d(2), 3, 50), (21, d(2), 2, 300)]


def test_dropped_language_returns_on_carried_day(scenario):
    s, _, _ = scenario
    assert s.rows("repo_snapshots", d(3)) == []
    assert (11, d(4), 1, 100) in s.rows("language_snapshots", d(4))


def test_facts_take_first_record_dimensions_last(scenario):
    s, _, _ = scenario
    assert (12, d(5), 7, 8, 11) in s.rows("repo_snapshots", d(5))
    assert [r for r in s.rows("language_snapshots", d(5)) if r[0] == 12] == [(12, d(5), 1, 5), (12, d(5), 3, 650)]


def test_empty_language_map_keeps_metrics(scenario):
    s, _, _ = scenario
    assert (13, d(6), 6, 7, 10) in s.rows("repo_snapshots", d(6))
    assert [r for r in s.rows("language_snapshots", d(6)) if r[0] == 13] == []


def test_cursors_move_for_requested_names_only(scenario):
    s, _, _ = scenario
    assert s.rows("ingestion_state") == [
        ("acme", dt.datetime(2024, 1, 6)), ("birch", dt.datetime(2024, 1, 4))]


def test_warnings_are_stored_and_counted(scenario):
    s, results, _ = scenario
    assert [(r.summary["empty_accounts"], r.summary["rejected_records"], r.summary["missing_languages"])
            for r in results] == [(0, 4, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 1)]
    stored = s.wh.table("warnings").filter("kind = 'missing_languages'").select("run_date", "repo_id").distinct()
    assert [tuple(r) for r in stored.collect()] == [(d(6), 13)]
    assert s.wh.table("warnings").filter("kind = 'low_volume'").count() >= len(results)
    assert all(r.seconds > 0 for r in results)


def test_a_failed_gate_changes_no_table_and_later_dates_load(spark, tmp_path):
    s = Scenario(spark, str(tmp_path / "warehouse"))
    s.run(d(1), ["acme"], {"acme": [record(11, "anvil", "acme", 10, 4, 1, d(1))]}, {("acme", "anvil"): {"C": 1}})
    before = fingerprint(s.wh)
    # a record without a name, made up to fail the gate
    nameless = {**record(12, "bolt", "acme", 1, 1, 1, d(2)), "name": None}
    assert not s.run(d(2), ["acme"], {"acme": [nameless]}, {}).published
    assert fingerprint(s.wh) == before
    assert s.run(d(3), ["acme"], {"acme": [record(12, "bolt", "acme", 1, 1, 1, d(3))]}, {}).published
    assert [r[0] for r in s.rows("repo_snapshots", d(3))] == [11, 12]


def test_rejects_are_quarantined(scenario):
    s, _, _ = scenario
    reasons = sorted(r[4] for r in s.rows("quarantine"))
    assert reasons == ["missing_id", "missing_id", "missing_owner", "missing_owner"]


def test_repeating_a_load_changes_no_table(scenario):
    s, _, _ = scenario
    now = fingerprint(s.wh)
    again = s.run(d(6), ["acme"], {"acme": [record(13, "cog", "acme", 6, 7, 10, d(6))]}, {("acme", "cog"): {}})
    assert again.summary["metric_rows_added"] == 0 and again.summary["language_rows_added"] == 0
    s.wh.refresh()
    assert fingerprint(s.wh) == now


def test_earlier_run_date_is_refused(scenario):
    s, _, _ = scenario
    with pytest.raises(ValueError):
        s.run(d(3), ["acme"], {}, {})


def test_steady_state_carry_forward_reads_kept_tables_not_history(spark, scenario):
    s, _, _ = scenario
    empty = spark.createDataFrame([], LISTING_PAGES)
    batch = L.make_batch(s.wh, empty, spark.createDataFrame([], LANGUAGE_PAYLOADS),
                         spark.createDataFrame([], TRACKED_ACCOUNTS), d(7))
    for frame, kept, history in [
        (batch.carry_forward_metrics, "/tables/current_repo_metrics/", "/tables/repo_snapshots/"),
        (batch.carry_forward_languages, "/tables/current_repo_languages/", "/tables/language_snapshots/"),
    ]:
        files = frame.inputFiles()
        assert any(kept in f for f in files) and not any(history in f for f in files)


def test_existing_keys_are_checked_in_the_run_date_partition_only(spark, scenario):
    s, _, _ = scenario
    batch = L.make_batch(s.wh, spark.createDataFrame([], LISTING_PAGES), spark.createDataFrame([], LANGUAGE_PAYLOADS),
                         spark.createDataFrame([], TRACKED_ACCOUNTS), d(6))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        for frame in [batch.insert_repo_snapshots, batch.insert_language_snapshots]:
            plan = frame._jdf.queryExecution().executedPlan().toString()
            scans = [line for line in plan.splitlines() if "FileScan" in line and "snapshots]" in line]
            assert scans and all(re.search(r"PartitionFilters: \[[^\]]*snapshot_date#\d+ (<=>|=) 2024-01-06", ln)
                                 for ln in scans), plan
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
