"""Near copies by signatures against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from starledger.llm import signatures
from starledger.llm.signatures import SYMBOLS, candidate_groups, chunks, signature_groups
from tests.llm.test_near_copies import brute, made_up_rows


@pytest.mark.parametrize("words, percent, piece", [(2, 80, 512), (5, 80, 3), (1, 60, 8)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, words, percent, piece):
    monkeypatch.setattr(signatures, "PIECE", piece)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows + rows[:4]], "doc_id long, text string, node int, key string").repartition(3)
    got = signature_groups(docs, words, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == sorted((d, n, c, d == c) for d, n, c in [*brute(rows, words, percent), *brute(rows, words, percent)[:4]])


def test_every_pair_within_the_distance_is_joined(spark, monkeypatch):
    """Groups of made-up signatures: a first one, and others that differ from it or from each other in as much as is allowed."""
    monkeypatch.setattr(signatures, "PIECE", 5)
    _, distance = chunks(80)
    rng = np.random.default_rng(5)
    rows = []
    for group in range(30):
        own = rng.integers(0, 1 << 16, SYMBOLS).astype(np.uint16)
        for member in range(6):
            rows.append((int(rng.integers(1 << 60)), own.tobytes(), group))
            own = own.copy()
            at = rng.choice(SYMBOLS, distance, replace=False)
            own[at] += np.uint16(1 + member)
    groups = candidate_groups(spark.createDataFrame(rows, "node long, signature binary, g int").drop("g"), 80)
    found = {r.node: r.component for r in groups.collect()}
    assert found == {node: min(n for n, _, h in rows if h == g) for node, _, g in rows}


def test_missing_ids_and_empty_tables(spark, sentences):
    text = sentences("en", 50, 1)
    docs = spark.createDataFrame([(None, text), (None, None), (4, text + " more"), (5, "")], "doc_id long, text string")
    got = signature_groups(docs, 2).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 4, False), (None, None, True), (4, 4, True), (5, 5, True)]))
    assert signature_groups(docs.limit(0)).collect() == []
