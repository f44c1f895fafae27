"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starledger.llm import near_copies
from starledger.llm.components import components
from starledger.llm.near_copies import keep_one_of_each_group, near_copy_groups
from starledger.session import checkpoint_dir


def shingles(text, k):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def brute(rows, k, percent):
    sets = [shingles(t, k) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), d), d)
    return sorted((d, len(sets[i]), least[find(i)]) for i, (d, _) in enumerate(rows))


def made_up_rows(n=160):
    """Invented texts: chains of edited copies, many copies of one text, shared passages, short and empty ones."""
    rng = random.Random(3)
    words = lambda m: [f"w{rng.randrange(400)}" for _ in range(m)]
    texts, shared = [words(90)], words(40)
    for i in range(n):
        w = list(texts[0] if i % 3 == 0 else rng.choice(texts) if rng.random() < 0.6 else words(rng.choice([1, 3, 5, 7, 12, 30, 80, 300])))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            w[rng.randrange(len(w))] = f"W{rng.randrange(400)}"
        if rng.random() < 0.1:
            w += shared
        texts.append(w)
    rows = [(i, " ".join(w)) for i, w in enumerate(texts)]
    return rows + [(1000, None), (1001, ""), (1002, " \n"), (1003, "one two"), (1004, "One  TWO"), (1005, " ".join(words(20000)))]


@pytest.mark.parametrize("k, percent, block, pivots", [(4, 85, 256, 64), (5, 80, 8, 2), (1, 60, 16, 1)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, k, percent, block, pivots):
    monkeypatch.setattr(near_copies, "BLOCK_NODES", block)
    monkeypatch.setattr(near_copies, "PIVOTS", pivots)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, node int, row_key string").repartition(3)
    got = near_copy_groups(docs, k, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == brute(rows, k, percent)


def test_class_hashes_travel_in_many_small_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET_SHINGLES", 700)
    monkeypatch.setattr(near_copies, "_HELD_KEYS", 300)
    rows = made_up_rows(60)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = near_copy_groups(docs, 4, 85).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == brute(rows, 4, 85)


def test_large_inputs_are_sorted_in_more_tasks_than_the_session_has_shuffle_partitions(spark, monkeypatch):
    plans, saved = {}, near_copies.saved

    def watched(df, purpose):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan().toString()
        return saved(df, purpose)

    monkeypatch.setattr(near_copies, "saved", watched)
    monkeypatch.setattr(near_copies, "BUCKET_SHINGLES", 700)
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", 100)
    rows = made_up_rows(60)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = near_copy_groups(docs, 4, 85).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == brute(rows, 4, 85)
    for purpose, column in [("shared-classes", "bucket"), ("candidate-edges", "key"), ("links", "row_key"), ("links", "block")]:
        tasks = re.findall(rf"RepartitionByExpression \[{column}#\d+L?\], (\d+)", plans[purpose])
        assert tasks and min(map(int, tasks)) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_tables_of_hashes_are_freed_once_the_links_are_known(spark):
    folder = Path(urlparse(checkpoint_dir(spark)).path)
    large = lambda: {p for name in ("shared-classes", "shingle-sets") for p in folder.glob(f"{name}-*")}
    before = large()
    rows = made_up_rows(20)
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert large() == before
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == brute(rows, 4, 85)


def test_one_of_each_group_stays(spark):
    rows = made_up_rows(40)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows + rows[:5]], "doc_id long, text string, component string")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = brute(rows, 5, 80)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, n, c in groups if d == c)


def test_unlike_texts_with_equal_ids_or_none_stay(spark, sentences):
    text = lambda i: sentences("en", 50, i)
    rows = [(1, text(1)), (1, text(2)), (None, text(3)), (None, text(4)), (None, text(5)), (2, text(5)), (3, text(1) + " more")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {*rows[:4], rows[5]} and kept.count() == 5


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copy_groups(docs).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(500, 400), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(41)} | {(500, 400), (400, 400)}
