"""Benchmark passages against a full edit-distance table, in made-up texts."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from starledger.llm.decontamination import Passages, align, benchmark_matches, drop_contaminated


def least_edits(passage, text):
    """Edits of the best place of passage in text, by the whole table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(rng, text, n):
    w = list(text)
    for _ in range(n):
        at = rng.randrange(len(w))
        w[at : at + 1] = rng.choice([[], ["#"], [w[at], "#"]])
    return "".join(w)


def test_alignment_equals_the_whole_table():
    rng = random.Random(1)
    for _ in range(60):
        passage = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 15)))
        region = "".join(rng.choice("abc") for _ in range(rng.randrange(20)))
        codes = [np.frombuffer(x.encode(), np.uint8) for x in (passage, region)]
        assert align(*codes, -len(passage), len(region))[0] == least_edits(passage, region)


def test_finds_what_the_edit_budget_allows(spark, sentences):
    rng = random.Random(7)
    items = [(i, sentences("en", 30 + i % 20, i)) for i in range(25)] + [(91, None), (92, "")]
    rows = []
    for i in range(60):
        text = sentences("en", rng.randrange(5, 120), 1000 + i)
        if i % 2:
            at = rng.randrange(len(text))
            text = text[:at] + " " + edited(rng, items[i % 25][1].upper() if i % 3 else items[i % 25][1], rng.choice([0, 0, 2, 4, 9, 14])) + text[at:]
        rows.append((i, text))
    docs = spark.createDataFrame([*rows, (500, None), (501, ""), (502, items[0][1]), (502, items[0][1]), (503, items[3][1][:-20])], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = benchmark_matches(docs, benchmark).collect()
    want = {(d, i) for d, t in [*rows, (502, items[0][1])] for i, p in items[:25] if least_edits(p.lower(), t.lower()) <= len(p) * 5 // 100}
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) + 1
    by_id = dict(rows)
    for r in found:
        if r.doc_id < 500 and r.edits == 0:
            assert by_id[r.doc_id].encode()[r.start : r.end].decode().lower() == items[r.item_id][1].lower()
    kept = drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*(d for d, _ in rows), 500, 501, 503} - {d for d, _ in want})
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert benchmark_matches(docs, benchmark.limit(0)).collect() == []


@pytest.mark.parametrize("percent", [5, 12])
def test_short_passages_keep_their_whole_edit_budget(percent):
    rng = random.Random(percent)
    letters = lambda n: "".join(rng.choice("abcde fgh") for _ in range(n))
    bodies = [letters(n) for n in (1, 3, 11, 12, 19, 20, 21, 25, 40, 59, 102, 240)]
    rows = [letters(60) + edited(rng, rng.choice(bodies[2:]), rng.choice([0, 1, 1, 2, 5, 9])) + letters(rng.randrange(30)) for _ in range(150)]
    data = np.frombuffer("".join(rows).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, rows)])
    blocks = Passages.of(list(range(len(bodies))), [b.encode() for b in bodies], percent)
    found = {(t, own.items[p]): edits for own in blocks for t, p, _, _, edits in own.find(data, offsets)}
    least = {(t, i): least_edits(b, r) for t, r in enumerate(rows) for i, b in enumerate(bodies)}
    assert found == {(t, i): n for (t, i), n in least.items() if n <= len(bodies[i]) * percent // 100}


def test_long_runs_of_one_character_take_seconds():
    passage = "the table below " + "-" * 30 + " lists all results of the second test"
    text = "-" * 1_000_000 + passage.replace("second", "secnd")
    (own,) = Passages.of([1], [passage.encode()], 5)
    began = time.monotonic()
    found = own.find(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    assert [(end, edits) for _, _, _, end, edits in found] == [(len(text), 1)] and time.monotonic() - began < 60
