"""Quality and language models on held-out texts and odd rows; all texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from starledger.llm.languages import identify_languages, train_languages
from starledger.llm.quality import QualityModel, fit_hinge, keep_good, score_quality, train_quality

ODD = [(900, None), (901, ""), (902, " \n "), (903, "12 345 !!"), (904, "é"), (905, "the " * 200_000), (None, "it was all they had"), (901, "")]


def junk(rng, text):
    words = text.split()
    kind = rng.randrange(3)
    return " | ".join(words) if kind == 0 else " ".join(w.upper() + "!!" for w in words) if kind == 1 else " ".join(w for w in words for _ in range(8))


def test_quality_on_held_out_texts(spark, sentences):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        text = sentences(rng.choice(["en", "fr"]), rng.randrange(20, 200), i)
        good = i % 4 != 0
        rows.append((i, text if good else junk(rng, text), int(good)))
    frame = spark.createDataFrame(rows + [(1, None, 1), (2, "x", None)], "doc_id long, text string, quality int")
    model = train_quality(frame.where("doc_id < 200"), frame.drop("text"))
    got = {r.doc_id: r.predicted for r in score_quality(frame.where("doc_id >= 200"), model).collect()}
    assert np.mean([got[i] == q for i, _, q in rows if i >= 200]) >= 0.97

    odd = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("doc_id", "text", "1 as score", "2 as predicted")
    scores = score_quality(odd, model).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    assert keep_good(odd, model).columns == odd.columns
    assert keep_good(odd, model).count() == sum(r.predicted for r in scores)
    assert score_quality(odd.limit(0), model).collect() == []


def test_quality_with_one_class_or_none(spark):
    one = spark.createDataFrame([(1, "a b", 1)], "doc_id long, text string, quality int")
    assert score_quality(one, train_quality(one, one)).first().predicted == 1
    assert score_quality(one, train_quality(one, one.limit(0))).first().predicted == 1
    assert isinstance(train_quality(one, one), QualityModel)


def test_dual_coordinate_descent_reaches_the_minimum():
    rng = np.random.default_rng(0)
    sets = [np.flatnonzero(rng.random(12) < 0.5) for _ in range(40)]
    signs, scales, cost = np.where(rng.random(40) < 0.5, 1.0, -1.0), rng.normal(size=12), np.full(40, 0.7)
    w, bias = fit_hinge(sets, signs, scales, cost, epochs=3000, tolerance=1e-9)
    x = np.zeros((40, 13))
    for row, s in zip(x, sets):
        row[s] = scales[s] / (np.linalg.norm(scales[s]) or 1)
        row[12] = 1
    loss = lambda v: v @ v / 2 + (cost * np.maximum(0, 1 - signs * (x @ v)) ** 2).sum()
    best = np.append(w, bias)
    assert all(loss(best) <= loss(best + step) + 1e-9 for step in rng.normal(size=(200, 13)) * 1e-3)


def test_languages_on_held_out_texts(spark, sentences):
    rows = [(i, sentences(lang, 5 + i % 40, i), lang) for i in range(80) for lang in ("en", "de", "fr")]
    frame = spark.createDataFrame(rows + [(0, None, "en"), (1, "abc", None)], "doc_id long, text string, lang string")
    model = train_languages(frame.where("doc_id < 50"))
    assert model.languages == ["de", "en", "fr"]
    got = identify_languages(frame.where("doc_id >= 50"), model, keep=("doc_id", "lang")).collect()
    assert len(got) == 90 and np.mean([r.lang == r.lang_pred for r in got]) >= 0.97

    odd = identify_languages(spark.createDataFrame(ODD, "doc_id long, text string").repartition(2), model).collect()
    assert len(odd) == len(ODD)
    und = {r.doc_id for r in odd if r.lang_pred == "und"}
    assert und == {900, 901, 902, 903} and all(0 <= r.score <= 1 for r in odd)


def test_a_score_does_not_depend_on_neighbours(spark, sentences):
    rows = [(i, sentences("en" if i % 2 else "de", i % 4, i)) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_languages(frame.selectExpr("text", "if(doc_id % 2 = 1, 'en', 'de') as lang"))
    together = sorted(map(tuple, identify_languages(frame.coalesce(1), model).collect()))
    apart = sorted(map(tuple, identify_languages(frame.repartition(30), model).collect()))
    assert [(a, b, round(c, 12)) for a, b, c in together] == [(a, b, round(c, 12)) for a, b, c in apart]


def test_no_labelled_language(spark):
    none = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert identify_languages(none, train_languages(none)).first().lang_pred == "und"


def test_languages_equal_plain_naive_bayes(spark):
    known = [("abcab ab", "x"), ("bcd", "x"), ("Abd dda é", "y"), ("ca", "z"), ("", "z")]
    asked = ["ab", "DDA", "a é b", "zq", "bcdbcd", "cab " * 30_000]
    grams = lambda text: Counter(text.lower()[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))
    counts = {lang: sum((grams(t) for t, own in known if own == lang), Counter()) for lang in "xyz"}
    size = 1 << 16

    def chances(text):
        logs = {}
        for lang, own in counts.items():
            total = sum(own.values()) + size / 2
            prior = sum(lang == other for _, other in known) / len(known)
            logs[lang] = math.log(prior) + sum(n * math.log((own[g] + 0.5) / total) for g, n in grams(text).items())
        top = max(logs.values())
        return {lang: math.exp(v - top) / sum(math.exp(w - top) for w in logs.values()) for lang, v in logs.items()}

    model = train_languages(spark.createDataFrame(known, "text string, lang string"))
    got = identify_languages(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    assert len(got) == len(asked)
    for r in got:
        due = chances(asked[r.doc_id])
        assert r.lang_pred == max(due, key=due.get) and r.score == pytest.approx(due[r.lang_pred], abs=1e-6)


def test_languages_of_an_empty_table_and_clashing_names(spark):
    frame = spark.createDataFrame([(1, "der die", "de", 5, "a"), (2, "the of", "en", 6, "b")], "doc_id long, text string, lang string, score int, lang_pred string")
    model = train_languages(frame)
    got = identify_languages(frame, model, keep=("doc_id", "score", "lang_pred"))
    assert got.columns == ["doc_id", "lang_pred", "score"]
    assert {(r.doc_id, r.lang_pred) for r in got.collect()} == {(1, "de"), (2, "en")}
    assert identify_languages(frame.limit(0), model).collect() == []
