"""Removed passages against a plain count of every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starledger.llm import passages
from starledger.llm.passages import remove_repeated_passages


def brute(rows, width):
    split = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[j : j + width]) for _, w in split for j in range(len(w) - width + 1))
    out = []
    for i, w in split:
        gone = {k for j in range(len(w) - width + 1) if seen[tuple(w[j : j + width])] > 1 for k in range(j, j + width)}
        out.append((i, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)))
    return out


def made_up_rows():
    """Invented texts: shared passages, copies, a periodic text, white space of every kind, nulls."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = [words(rng.choice([9, 10, 11, 25])) for _ in range(6)]
    rows = []
    for i in range(120):
        w = words(rng.randrange(60))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randrange(len(w) + 1)
            w[at:at] = rng.choice(shared)
        rows.append((i, rng.choice([" ", "  ", "\n", "\t"]).join(w)))
    rows += [(200, rows[3][1]), (3, rows[3][1]), (201, None), (202, ""), (203, " \n "), (204, "der " * 40), (205, "a b " * 6), (None, "x y z"), (206, "nb sp 　 " + rows[5][1])]
    rows += [(207, " ".join(words(30000))), (207, "one id, another text")]
    return rows


@pytest.mark.parametrize("bits", [20, 15])
def test_equals_a_count_of_all_windows(spark, bits):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, starts string, row_key int").repartition(5)
    got = remove_repeated_passages(docs, 10, sketch_bits=bits).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(map(tuple, got), key=key) == sorted(brute(rows, 10), key=key)


def test_equal_windows_of_one_task_join_their_group_once():
    key, check = np.array([7, 5, 7, 9, 7, 5], np.uint64), np.array([1, 1, 1, 1, 2, 1], np.uint32)
    group, n = passages._one_for_all(key, check)
    assert n.tolist() == [2, 2, 2, 1, 1, 2]
    assert group[[0, 1, 3, 4]].tolist() == [7, 5, 9, 7] and len(set(group[[2, 5]].tolist()) | {5, 7, 9}) == 5


def test_a_passage_in_every_text(spark, monkeypatch):
    monkeypatch.setattr(passages, "_HELD_WINDOWS", 100)
    rows = [(i, f"a{i} " + "one made up passage that stands in every text " * (1 + i % 3) + f"z{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = remove_repeated_passages(docs, 6, sketch_bits=15).collect()
    assert sorted(map(tuple, got)) == sorted(brute(rows, 6))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs, 5, sketch_bits=15).collect() == []
