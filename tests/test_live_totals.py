"""Company totals over made-up pages that land late, twice, out of order and around a crash."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from starledger.schemas import LISTING_PAGES, warehouse_schema
from starledger.streaming.live_totals import LiveTotals


def day(n):
    return dt.date(2024, 3, n)


def rec(repo_id, owner, stars, forks=1, issues=0):
    # a made-up listing record
    return {"id": repo_id, "name": "r", "owner": {"id": owner, "login": "x"}, "stargazers_count": stars, "forks_count": forks, "open_issues_count": issues}


def page(n, account, number, records):
    body = records if isinstance(records, str) else json.dumps(records)
    return (day(n), account, number, dt.datetime(2024, 3, n, 2, tzinfo=dt.timezone.utc), body)


SNAPSHOTS = [(1, day(1), 10, 2, 3), (1, day(2), 11, 2, 3), (1, day(2), 11, 2, 3), (2, day(2), None, 5, None), (3, day(2), 7, 7, 7), (4, day(2), 8, 8, 8)]
REPOS = [(1, 100), (2, 100), (3, None), (5, 100)]  # 4 is missing, 5 has no metrics
PAGES = [
    page(4, "b", 1, [rec(1, 200, 50), rec(6, 200, 1), rec(1, 300, 99)]),  # 1 moves to another company and stands twice
    page(4, "a", 2, [rec(6, 100, 3)]),  # the first account's record counts
    page(3, "a", 1, [rec(1, 100, 12), rec(3, 300, 4, None, 2), rec(0, 100, 9), {"id": 8, "owner": {}}]),
    page(5, None, None, [rec(7, 400, 2)]),
    page(5, "", None, [rec(7, 400, 6)]),
    page(5, "a", 1, "[{broken"),
    page(5, "a", 2, []),
]
BEFORE = {(100, 2, 11, 7, 3)}
AFTER = {(100, 2, 3, 6, 0), (200, 1, 50, 1, 0), (300, 1, 4, 0, 2), (400, 1, 2, 1, 0)}


def history(spark):
    repos = [(i, c, None, None, None, None, None) for i, c in REPOS]
    return spark.createDataFrame(SNAPSHOTS, warehouse_schema("repo_snapshots")), spark.createDataFrame(repos, warehouse_schema("repos"))


def land(spark, folder, name, pages):
    spark.createDataFrame(pages, LISTING_PAGES).coalesce(1).write.parquet(f"{folder}/{name}")


def rows(live):
    found = [tuple(r) for r in live.totals().collect()]
    assert len(found) == len(set(found))
    return set(found)


class CrashAfterWrite(LiveTotals):
    """Writes a micro-batch's changes and fails before its progress is saved."""

    def _append(self, batch, batch_id):
        super()._append(batch, batch_id)
        raise RuntimeError("made-up crash")


def test_totals_follow_each_page_through_a_crash(spark, tmp_path):
    live = lambda kind=LiveTotals: kind(spark, f"{tmp_path}/pages/*", *history(spark), f"{tmp_path}/state")
    land(spark, f"{tmp_path}/pages", "0", [page(3, "a", 9, [])])
    assert rows(live()) == set()
    live().run_available()
    assert rows(live()) == BEFORE
    land(spark, f"{tmp_path}/pages", "1", PAGES[:1])
    with pytest.raises(Exception, match="made-up crash"):
        live(CrashAfterWrite).run_available()
    live().run_available()
    assert rows(live()) == {(100, 1, 0, 5, 0), (200, 2, 51, 2, 0)}
    land(spark, f"{tmp_path}/pages", "2", PAGES[1:] + PAGES[:1])
    live().run_available()
    assert rows(live()) == AFTER
    live().run_available()
    assert rows(live()) == AFTER


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_grouping_of_pages_do_not_matter(spark, tmp_path, seed):
    order = random.Random(seed).sample(PAGES * 2, 2 * len(PAGES))
    for i in range(0, len(order), 5):
        land(spark, f"{tmp_path}/pages", str(i), order[i : i + 5])
    live = LiveTotals(spark, f"{tmp_path}/pages/*", *history(spark), f"{tmp_path}/state", max_files_per_trigger=seed)
    live.run_available()
    assert rows(live) == AFTER


def test_only_changed_repositories_are_written_again(spark, tmp_path):
    live = LiveTotals(spark, f"{tmp_path}/pages/*", *history(spark), f"{tmp_path}/state")
    kept = lambda: spark.read.parquet(f"{tmp_path}/state/newest").count()
    land(spark, f"{tmp_path}/pages", "0", PAGES)
    live.run_available()
    before = kept()
    land(spark, f"{tmp_path}/pages", "1", [*PAGES, page(6, "a", 1, [rec(7, 100, 1)])])
    live.run_available()
    assert kept() == before + 1
