"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starledger.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :]))


def expected(texts: list[str | None], letters: int) -> list[tuple]:
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", lower(t)) if len(w) >= letters)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        while form[w] is not None:
            w = form[w]
        return w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts[form[w]] if form[w] else 0) for w, n in counts.items())


def check(spark, texts, letters=7):
    docs = spark.createDataFrame([(t, i, "clash") for i, t in enumerate(texts)], "text string, n long, word string").repartition(3)
    got = spelling_variants(docs, letters=letters)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got.collect())
    assert got == expected(texts, letters)
    return got


@pytest.mark.parametrize("letters", [1, 7])
def test_variants_match_a_comparison_of_all_words(spark, letters):
    """Made-up words of few different letters, so that many are near each other, some far longer than an edge."""
    rng = random.Random(letters)
    words = ["".join(rng.choice("abÉ") for _ in range(rng.randint(letters, letters + 3))) for _ in range(250)]
    for size in (13, 22, 41, 90):
        base = "".join(rng.choice("abcdé") for _ in range(size))
        words += [base[:i] + rng.choice(["", "x", base[i] + "b"]) + base[i + 1 :] for i in range(0, size, 3)] + [base]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)] + [None, "", "12 ÷ 7", " ".join(words)] + [" ".join(words[:3]).upper()] * 30
    assert any(near for *_, near, _ in check(spark, texts, letters))


def test_forms_lead_to_one_root_and_very_long_words_meet(spark):
    """Each form occurs ten times as often as the one before; the long words are made up."""
    chain = [("lettera", 2), ("letterb", 20), ("letterbb", 200), ("lettersbb", 2000)]
    long = "".join(random.Random(1).choice("abcd") for _ in range(60_000))
    texts = [f"{w} " * n for w, n in chain] + [f"{long} {long[:40_000]}{long[40_001:]}"] * 2
    got = {r[0]: r for r in check(spark, texts)}
    assert got["lettera"][2] == "lettersbb" and got[long][4] == 1


def test_no_words(spark):
    assert check(spark, [None, ""]) == []
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
