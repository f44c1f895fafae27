"""The streaming load on made-up landed files: a late page, a crash inside a
micro-batch, restarts, and the same tables as the batch replay."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from starledger.plans import load as L
from starledger.plans.maintenance import fingerprint
from starledger.schemas import LANGUAGE_PAYLOADS, LISTING_PAGES, PAGE_MANIFEST, TRACKED_ACCOUNTS
from starledger.sources.warehouse import Warehouse
from starledger.streaming.load import StreamingLoad


def day(n):
    return dt.date(2024, 3, n)


def at(n, hour):
    return dt.datetime(2024, 3, n, hour, tzinfo=dt.timezone.utc)


def rec(repo_id, name, stars, n):
    # a made-up listing record
    return {"id": repo_id, "name": name, "full_name": f"acme/{name}", "owner": {"id": 1, "login": "acme"},
            "language": "Go", "created_at": "2024-01-01T00:00:00Z", "updated_at": f"2024-03-{n:02d}T01:00:00Z",
            "stargazers_count": stars, "forks_count": 1, "open_issues_count": 0}


# (file, run date, page, landed at, body); files arrive in this order
ARRIVALS = [
    ("f1", day(1), 1, at(1, 2), [rec(11, "anvil", 5, 1)]),
    ("f1", day(1), 3, at(1, 2), []),
    ("f2", day(2), 1, at(2, 2), [rec(12, "bolt", 7, 2)]),
    ("f2", day(2), 2, at(2, 2), []),
    ("f3", day(5), 1, at(5, 2), [rec(11, "anvil", 6, 5)]),
    ("f3", day(5), 2, at(5, 2), []),
    ("f3", day(1), 2, at(5, 5), [rec(13, "cog", 9, 1)]),  # lands four days late
]
# (file, run date, pages that the source sent); page 3 of the last run date is lost
MANIFEST = [("f1", day(1), [1, 2, 3]), ("f2", day(2), [1, 2]), ("f3", day(5), [1, 2, 3])]
PAYLOADS = [
    ("f1", day(1), "anvil", at(1, 3), {"Go": 10}),
    ("f3", day(1), "cog", at(5, 6), {"C": 4}),
    ("f2", day(2), "bolt", at(2, 3), {"Go": 3, "Rust": 2}),
    ("f3", day(5), "anvil", at(5, 3), {"Go": 12}),
]


def write_file(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def land(spark, root, upto):
    for f in [f"f{i}" for i in range(1, upto + 1)]:
        pages = [(d, "acme", p, ts, json.dumps(b)) for ff, d, p, ts, b in ARRIVALS if ff == f]
        payloads = [(d, "acme", n, 1, ts, m) for ff, d, n, ts, m in PAYLOADS if ff == f]
        write_file(spark, f"{root}/pages", f, pages, LISTING_PAGES)
        sent = [(d, "acme", p, 1, "", at(d.day, 3)) for ff, d, ps in MANIFEST if ff == f for p in ps]
        for i, row in enumerate(sent[:1] + [sent[1:]]):  # a manifest in two files, read one at a time
            write_file(spark, f"{root}/manifest", f"{f}-{i}", row if i else [row], PAGE_MANIFEST)
        for i, row in enumerate(payloads):
            write_file(spark, f"{root}/payloads", f"{f}-{i}", [row], LANGUAGE_PAYLOADS)


class CrashOnce(StreamingLoad):
    """Fails its first micro-batch after the buffer write, as a lost driver would."""

    crashed = False

    def _load_ready(self, final=False):
        if not CrashOnce.crashed:
            CrashOnce.crashed = True
            raise RuntimeError("made-up crash between buffer write and load")
        super()._load_ready(final)


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    accounts = spark.createDataFrame([("acme",)], TRACKED_ACCOUNTS)
    wh = Warehouse(spark, f"{root}/warehouse")

    def loader(cls=StreamingLoad):
        return cls(spark, wh, f"{root}/landing/pages/*", f"{root}/landing/payloads/*", f"{root}/landing/manifest/*", accounts, f"{root}/state", max_files_per_trigger=1)

    land(spark, f"{root}/landing", 1)
    with pytest.raises(Exception):
        loader(CrashOnce).run_available()
    loader().run_available()
    assert wh.attempted_dates() == set()
    land(spark, f"{root}/landing", 2)
    loader().run_available()
    assert wh.attempted_dates() == set()
    land(spark, f"{root}/landing", 3)
    loader().run_available()
    complete = set(wh.attempted_dates())
    loader().finish()
    return wh, complete, root, accounts


def test_complete_dates_load_in_order_before_the_input_ends(streamed):
    _, complete, _, _ = streamed
    assert complete == {day(1), day(2)}


def test_late_page_is_folded_into_its_run_date(streamed):
    wh, _, _, _ = streamed
    rows = {(r.repo_id, r.snapshot_date): r.stars for r in wh.table("repo_snapshots").collect()}
    assert rows[(13, day(1))] == 9 and rows[(11, day(1))] == 5
    assert rows[(11, day(5))] == 6 and rows[(13, day(5))] == 9


def test_each_date_loaded_once(streamed):
    wh, _, _, _ = streamed
    dates = [r.run_date for r in wh.runs() if r.kind == "load"]
    assert sorted(dates) == [day(1), day(2), day(5)]


def test_stream_equals_batch_replay(spark, streamed):
    wh, _, root, accounts = streamed
    batch = Warehouse(spark, f"{root}/batch")
    pages = spark.read.schema(LISTING_PAGES).parquet(f"{root}/landing/pages/*")
    payloads = spark.read.schema(LANGUAGE_PAYLOADS).parquet(f"{root}/landing/payloads/*")
    L.replay(batch, pages, payloads, accounts)
    assert fingerprint(batch) == fingerprint(wh)


def test_what_lands_after_the_end_is_reported_and_the_stream_goes_on(spark, streamed):
    wh, _, root, accounts = streamed
    loader = StreamingLoad(spark, wh, f"{root}/landing/pages/*", f"{root}/landing/payloads/*", f"{root}/landing/manifest/*", accounts, f"{root}/state")
    assert loader.late_after_load().count() == 0
    pages = [(day(n), "acme", p, at(9, 2), "[]") for n, p in [(5, 3), (3, 1), (6, 1)]]
    write_file(spark, f"{root}/landing/pages", "f4", pages, LISTING_PAGES)
    write_file(spark, f"{root}/landing/payloads", "f4", [(day(5), "acme", "bolt", 9, at(9, 3), {"C": 1})], LANGUAGE_PAYLOADS)
    write_file(spark, f"{root}/landing/manifest", "f4", [(day(n), "acme", 1, 0, "", at(9, 3)) for n in (3, 6)], PAGE_MANIFEST)
    loader.run_available()
    assert wh.attempted_dates() == {day(1), day(2), day(5), day(6)}
    late = {(r.kind, r.run_date, r.name, r.page) for r in loader.late_after_load().collect()}
    assert late == {("page", day(5), "acme", 3), ("page", day(3), "acme", 1), ("payload", day(5), "acme/bolt", None)}
