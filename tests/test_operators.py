"""Reusable operators against brute-force Python versions on small built rows,
including a group that holds a third of all rows, NULL groups and ties."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starledger.operators.checks import duplicate_keys, null_counts, orphans
from starledger.operators.keys import assign_surrogate_ids, insert_if_absent, upsert
from starledger.operators.latest import last_values, latest_per_key, rank_within_groups, top_n_per_group
from starledger.operators.versions import version_intervals
from starledger.plans import analytics as A
from starledger.plans import history as H


def skewed_rows(n=600, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None, "B"])
        rows.append((group, rng.randint(0, 3), rng.randint(0, 20), f"n{rng.randint(0, 9)}", i))
    return rows


def test_rank_within_groups_equals_window(spark):
    df = spark.createDataFrame(skewed_rows(), "g string, day int, stars int, name string, id int")
    order = [F.desc("stars"), F.asc("name"), F.asc("id")]
    got = rank_within_groups(df, ["g", "day"], order).select("id", "rank")
    want = df.select("id", F.row_number().over(Window.partitionBy("g", "day").orderBy(*order)).alias("rank"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_top_n_per_group_brute_force(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, day int, stars int, name string, id int")
    got = sorted(r.id for r in top_n_per_group(df, ["g"], [F.desc("stars"), F.asc("id")], 3).collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[4]))
        want += [r[4] for r in members[:3]]
    assert got == sorted(want)


def test_last_values_brute_force(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, day int, stars int, name string, id int")
    got = {(r.g, r.stars) for r in last_values(df, ["g"], ["day", "id"], ["stars"]).collect()}
    want = set()
    for g in {r[0] for r in rows}:
        last = max((r for r in rows if r[0] == g), key=lambda r: (r[1], r[4]))
        want.add((g, last[2]))
    assert got == want


def test_latest_per_key_ignores_identical_copies(spark):
    rows = [(1, 1, 10), (1, 2, 12), (1, 2, 12), (2, 5, 3), (2, 1, 9)]
    df = spark.createDataFrame(rows, "k int, d int, v int")
    assert sorted(map(tuple, latest_per_key(df, ["k"], "d", ["v"]).collect())) == [(1, 2, 12), (2, 5, 3)]


def test_surrogate_ids_follow_sorted_order(spark):
    names = [f"lang{random.Random(3).randint(0, 10**6)}-{i}" for i in range(257)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(5)
    got = {r.name: r.id for r in assign_surrogate_ids(df, "name", "id", 40).collect()}
    assert got == {n: 41 + i for i, n in enumerate(sorted(names))}


def test_insert_if_absent_and_upsert(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    assert sorted(map(tuple, insert_if_absent(new, stored, ["k"]).collect())) == [(3, "c")]
    assert sorted(map(tuple, upsert(stored, new, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "c")]


def test_version_intervals(spark):
    obs = [(1, "x", 1), (1, "x", 2), (1, "y", 3), (1, None, 4), (1, None, 5), (1, "x", 6), (2, "z", 1)]
    df = spark.createDataFrame(obs, "k int, v string, d int")
    got = sorted(map(tuple, version_intervals(df, ["k"], ["v"], "d").collect()),
                 key=lambda r: (r[0], r[2]))
    assert got == [(1, "x", 1, 3), (1, "y", 3, 4), (1, None, 4, 6), (1, "x", 6, None), (2, "z", 1, None)]


def test_checks(spark):
    df = spark.createDataFrame([(1, None), (1, "a"), (None, "b")], "k int, v string")
    assert sorted(map(tuple, null_counts(df, "t", ["k", "v"]).collect())) == [("t", "k", 1), ("t", "v", 1)]
    assert [tuple(r) for r in duplicate_keys(df, "t", ["k"]).collect()] == [("t", "k", "1", 2)]
    parent = spark.createDataFrame([(1,)], "k int")
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    assert [tuple(r) for r in orphans(child, "c", "k", parent, "k").collect()] == [("c", "k", 2, 2)]


def test_repo_transfers_from_versions(spark):
    import datetime as dt

    from starledger.plans.history import repo_transfers

    d = dt.date
    versions = [
        (1, "a", 10, d(2024, 1, 1), d(2024, 1, 3)),
        (1, "a", 20, d(2024, 1, 3), d(2024, 1, 5)),  # moved from company 10 to 20
        (1, "b", 20, d(2024, 1, 5), None),  # renamed only
        (2, "c", None, d(2024, 1, 1), d(2024, 1, 2)),
        (2, "c", 30, d(2024, 1, 2), None),  # owner appears
        (3, "d", 40, d(2024, 1, 1), None),
    ]
    df = spark.createDataFrame(versions, "repo_id bigint, name string, company_id bigint, valid_from date, valid_to date")
    assert sorted(map(tuple, repo_transfers(df).collect())) == [
        (1, "a", 10, 20, d(2024, 1, 3)), (2, "c", None, 30, d(2024, 1, 2))]


def test_ranks_and_ids_of_many_rows_with_another_column(spark):
    rows = spark.range(500_000).selectExpr("id % 3 AS g", "hash(id) AS v", "id", "repeat('x', 20) AS other")
    window = Window.partitionBy("g").orderBy("v", "id")
    ranked = rank_within_groups(rows, ["g"], [F.col("v"), F.col("id")])
    wrong = ranked.withColumn("plain", F.row_number().over(window)).where("rank <> plain")
    assert ranked.count() == 500_000 and wrong.count() == 0
    ids = assign_surrogate_ids(rows.select("id", "other"), "id", "number", 10)
    assert ids.where("number <> id + 11").count() == 0 and ids.count() == 500_000


def test_totals_follow_the_owner_of_the_day(spark):
    """Made-up repositories: one is transferred twice, one company is renamed, one repository has no version."""
    days = [dt.date(2024, 3, n) for n in range(1, 11)]
    owners = {1: [(days[0], 7), (days[3], 8), (days[6], 7)], 2: [(days[0], 8)], **{i: [(days[0], 9)] for i in range(10, 60)}}
    logins = {7: [(days[0], "a")], 8: [(days[0], "b"), (days[5], "B")], 9: [(days[4], "a")]}
    snaps = [(r, d, 10 * r + i, r, 1) for r in [*owners, 99] for i, d in enumerate(days)]

    def versions(given):
        return [(k, v, f, own[i + 1][0] if i + 1 < len(own) else None) for k, own in given.items() for i, (f, v) in enumerate(own)]

    def on(given, day):
        return max(((f, v) for f, v in given if f <= day), default=(None, None))[1]

    want = {}
    for r, d, stars, forks, issues in snaps:
        if r in owners:
            n, s, f, o = want.get((on(owners[r], d), d), (0, 0, 0, 0))
            want[on(owners[r], d), d] = (n + 1, s + stars, f + forks, o + issues)
    frame = spark.createDataFrame(snaps + snaps[:7], "repo_id long, snapshot_date date, stars long, forks long, open_issues int")
    names = spark.createDataFrame(versions(owners), "repo_id long, company_id long, valid_from date, valid_to date")
    named = spark.createDataFrame(versions(logins), "company_id long, login string, valid_from date, valid_to date")
    got = H.company_history_by_owner(frame, names, named).collect()
    assert {tuple(r) for r in got} == {(c, d, on(logins[c], d), *totals) for (c, d), totals in want.items()} and len(got) == len(want)


def test_a_language_under_two_ids_is_one(spark):
    day = lambda n: dt.date(2024, 3, n)
    facts = spark.createDataFrame([(1, day(1), 5, 9), (1, day(2), 6, 9), (2, day(2), 6, 9)], "repo_id long, snapshot_date date, language_id long, bytes long")
    names = spark.createDataFrame([(5, "Go"), (6, "Go")], "language_id long, language_name string")
    assert [tuple(r) for r in A.language_first_seen(facts, names).collect()] == [("Go", day(1), 1, 2)]
