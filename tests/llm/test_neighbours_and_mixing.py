"""Neighbours against all inner products, and mixtures against their targets."""

from __future__ import annotations

import numpy as np
import pytest

from starledger.llm import mixing, neighbours
from starledger.llm.mixing import document_rates, mixed
from starledger.llm.neighbours import hadamard, nearest_neighbours


def test_hadamard_is_orthonormal():
    h = hadamard(np.eye(16))
    assert np.allclose(h @ h.T, np.eye(16))


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PIECE", 50)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 60)) * rng.choice([0.3, 1, 5], (900, 1))
    x[200:300] = x[200]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(1000, None), (1020, []), (1040, [0.0] * 60), (1060, [None] + [1.0] * 59), (1080, [float("nan")] * 60), (1100, [float("inf")] * 60), (1120, [1.0, 2.0])]
    frame = spark.createDataFrame([(i, v, 3) for i, v in rows + bad], "vec_id long, embedding array<double>, rank int").repartition(3)
    got = nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), 20).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r)
    assert sorted(found) == list(range(0, 900, 20))
    hits = 0
    for q, own in found.items():
        scores = x @ x[q]
        assert [r["rank"] for r in own] == list(range(1, 21)) and q not in [r.vec_id for r in own]
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]], rtol=1e-12)
        assert all((-a.score, a.vec_id) < (-b.score, b.vec_id) for a, b in zip(own, own[1:]))
        best = [i for i in np.lexsort((np.arange(900), -np.round(scores, 9))) if i != q][:20]
        hits += len({r.vec_id for r in own} & set(best))
    assert hits / (20 * len(found)) >= 0.9
    few = nearest_neighbours(frame.where("vec_id < 4"), frame.where("vec_id = 0"), 20).collect()
    assert len(few) == 3 and nearest_neighbours(frame.limit(0), frame.limit(0)).collect() == []


@pytest.mark.parametrize("n", [2, 21, 100])
def test_small_tables_give_every_neighbour_due(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 24))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), 20).collect()
    asked = range(0, n, 20)
    assert sorted((r.query_id, r["rank"]) for r in got) == [(q, i + 1) for q in asked for i in range(min(20, n - 1))]
    if n <= 21:
        assert {(r.query_id, r.vec_id) for r in got} == {(q, i) for q in asked for i in range(n) if i != q}


def test_tokens_reach_their_targets(spark, sentences):
    rows = [(i, sentences(lang, 30 + i % 50, i), lang if i % 5 else None, 1.0) for i, lang in enumerate(["en"] * 300 + ["de"] * 90 + ["fr"] * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "en", 1.0), (901, "", None, 1.0)], "doc_id long, text string, domain string, rate double").repartition(3)
    weights = {"en": 0.5, "de": 0.2, "fr": 0.3}
    got = document_rates(docs, docs, weights).collect()
    assert len(got) == docs.count() and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in got)
    total = sum(r.n_words for r in got)
    for lang, weight in weights.items():
        assert abs(sum(r.n_words * r.rate for r in got if r.domain == lang) / total - weight) < 0.02
    result = mixed(docs, docs, weights)
    assert result.columns == docs.columns and result.count() == sum(r.copies for r in got)
    assert {r.rate for r in document_rates(docs, docs.limit(0)).collect()} == {1.0}
    assert document_rates(docs.limit(0), docs).collect() == []


def test_small_domains_beside_a_large_one(spark):
    # Made-up words: each language has many, and those of the large one are the most common by far.
    rng = np.random.default_rng(5)
    text = lambda lang: " ".join(f"{lang}{i}" for i in rng.integers(0, 400, 60))
    langs = ["en"] * 970 + ["de"] * 15 + ["fr"] * 15
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(langs)], "doc_id long, text string, domain string").repartition(3)
    got = document_rates(docs, docs).collect()
    assert [r.domain for r in sorted(got, key=lambda r: r.doc_id)] == langs
    assert all((r.rate < 1) == (r.domain == "en") for r in got)


def test_rows_with_equal_ids_or_none_are_mixed(spark, sentences):
    rows = [(i if i < 40 else 7 if i < 60 else None, sentences("en", 30, i), "en") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labelled = docs.where("doc_id <> 7")
    assert sorted(r.text for r in mixed(docs, labelled).collect()) == sorted(t for _, t, _ in rows)


def test_a_rare_domain_takes_part_in_a_small_sample(spark, monkeypatch, sentences):
    monkeypatch.setattr(mixing, "MOST_PER_DOMAIN", 20)
    langs = ["en"] * 600 + ["de"] * 2
    docs = spark.createDataFrame([(i, sentences(lang, 60, i), lang) for i, lang in enumerate(langs)], "doc_id long, text string, domain string")
    model = mixing.train_domains(docs, docs)
    assert model.domains == ["de", "en"] and np.allclose(np.exp(model.priors), [2 / 602, 600 / 602])
    assert [r.domain for r in document_rates(docs, docs).orderBy("doc_id").collect()] == langs


def test_fitting_goes_on_until_targets_are_met_or_cannot_be(spark):
    # Posteriors so alike that each round closes little of the gap.
    members = spark.createDataFrame([(100, [0.65, 0.35])] * 5 + [(100, [0.35, 0.65])] * 5, "n long, p array<double>").coalesce(1)
    _, tokens = mixing.fit_rates(members, [550.0, 450.0])
    assert np.allclose(tokens, [550, 450], rtol=0.001)
    _, tokens = mixing.fit_rates(members, [900.0, 100.0])  # no rates lead there
    assert tokens[0] < 900 and tokens[1] > 100


def test_rates_are_the_best_that_none_below_zero_can_be(spark):
    kinds = [(100, [0.9, 0.1, 0.0]), (80, [0.2, 0.7, 0.1]), (50, [0.3, 0.3, 0.4])]
    members = spark.createDataFrame(kinds * 4, "n long, p array<double>").coalesce(1)
    tokens = np.array([[n * x for x in p] for n, p in kinds]) * 4
    sizes = tokens.sum(axis=0)
    targets = np.array([100.0, 700.0, 120.0])
    steps, have = mixing.fit_rates(members, targets.tolist())
    rates = np.array([r.rate for r in members.limit(3).select(mixing._rate(steps).alias("rate")).collect()])
    assert np.allclose(rates @ tokens, have)
    # Every mix of three rates on a fine grid
    grid = np.stack(np.meshgrid(*[np.linspace(0, 4, 161)] * 3), axis=-1).reshape(-1, 3)
    loss = lambda rate: ((rate @ tokens - targets) ** 2 / sizes).sum(axis=-1)
    best = grid[loss(grid).argmin()]
    assert best.min() == 0 and rates.min() == 0
    assert loss(rates) <= loss(best) * 1.02 and np.allclose(rates, best, atol=0.1)


def test_domains_that_miss_their_target_are_logged(spark, sentences, caplog):
    docs = spark.createDataFrame([(i, sentences(lang, 60, i), lang) for i, lang in enumerate(["en", "de"] * 20)], "doc_id long, text string, domain string")
    document_rates(docs, docs, {"en": 0.5, "xx": 0.5})
    assert "domain xx has a weight" in caplog.text
