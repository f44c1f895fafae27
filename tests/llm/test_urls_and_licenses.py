"""Verdicts on made-up pages and licence notices in made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from starledger.llm.license_texts import TEMPLATES
from starledger.llm.licenses import _weight, _words, find_notices, license_notices, wording_differences
from starledger.llm.url_filter import CRAWL_RULES, DAMPING, judge_pages, propagate


def test_rules_hosts_and_paths(spark):
    urls = {
        "http://A.example.COM/en/1?x=/fr/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/2#t": ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        "https://xwww.example.com/en/2": ("xwww.example.com", "/en/2", "example.com/en/", "block"),
        "ftp://b.net/ES/": ("b.net", "/ES/", None, "allow"),
        "http://b.net/es/a://c": ("b.net", "/es/a://c", "net/es/", "block"),
        "http://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://c.com?x": ("c.com", "", None, "allow"),
        "c.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    got = sorted(judge_pages(pages, CRAWL_RULES).collect())
    assert [tuple(r)[1:5] for r in got] == list(urls.values())
    assert judge_pages(pages.limit(0), CRAWL_RULES).collect() == []


def test_trust_and_distrust_follow_links(spark):
    link = lambda *hosts: "".join(f"<A class=x HREF='//{h}/a'>" for h in hosts)
    pages = [("http://good.com/a", link("friend.org")), ("http://friend.org/", link("far.org", "friend.org")), ("http://bad.net/es/", link("victim.org")), ("http://farm.org/", link("bad.net", "bad.net")), ("http://farm2.org/", link("farm.org")), ("http://far.org/", None), ("http://victim.org/", ""), ("http://alone.org/", "<a href='/x'>")]
    frame = spark.createDataFrame([(u, u, h) for u, h in pages], "page_id string, url string, html string")
    blocked = {r.host for r in judge_pages(frame, CRAWL_RULES).collect() if r.verdict == "block"}
    assert blocked == {"bad.net", "farm.org", "farm2.org"}


def test_ranks_equal_plain_pagerank(spark):
    """A made-up graph with cycles, and a chain of hosts longer than any fixed number of rounds would reach."""
    rng = np.random.default_rng(3)
    links = {(int(a), int(b)) for a, b in rng.integers(0, 25, (80, 2)) if a != b} | {(i, i + 1) for i in range(24, 60)}
    matrix = np.zeros((61, 61))
    for a, b in links:
        matrix[b, a] = 1 / sum(a == c for c, _ in links)
    start = np.zeros(61)
    start[[0, 3]] = 0.25, 0.75
    want = np.linalg.solve(np.eye(61) - DAMPING * matrix, (1 - DAMPING) * start)
    edges = spark.createDataFrame([("trust", str(a), str(b), float(matrix[b, a])) for a, b in links], "kind string, source string, target string, share double")
    ranks = propagate(edges, spark.createDataFrame([("trust", "0", 1.0), ("trust", "3", 3.0)], "kind string, host string, weight double"))
    got = {int(r.host): r["rank"] for r in ranks.collect()}
    assert set(got) == set(np.flatnonzero(want)) and all(abs(got[i] / want[i] - 1) < 0.01 for i in got)


def test_every_template_is_found_under_its_own_licence(spark, sentences):
    rows = [(i, f"{sentences('en', 40, i)}\n{text}\n{sentences('en', 40, -i)}") for i, (_, text) in enumerate(TEMPLATES)]
    rows += [(101, None), (102, ""), (103, "a driving license was not needed"), (104, "Licensed under the Apache License, Version 7.5."), (105, "Released  under\nthe MIT license. " * 2)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in [*rows, rows[0]]], "doc_id long, text string, start int")
    by_id = {}
    for r in license_notices(docs).collect():
        by_id.setdefault(r.doc_id, []).append((r.license, r.differences))
    assert by_id.pop(105) == [("MIT", []), ("MIT", [])] and by_id.pop(0) == [(TEMPLATES[0][0], [])] * 2
    assert by_id == {i: [(name, [])] for i, (name, _) in enumerate(TEMPLATES) if i}
    assert license_notices(docs.limit(0)).collect() == []


def test_changed_notices_get_the_licence_of_the_nearest_template():
    """Templates with a few words changed, against the differences from every template."""
    rng = random.Random(2)
    texts = [(name, text.split()) for name, text in TEMPLATES if len(text.split()) >= 40]
    for name, words in texts * 2:
        words = list(words)
        for at in rng.sample(range(2, len(words) - 2), len(words) // 50):
            if not re.search(r"\d|Lesser|Affero|licen|permission", words[at], re.I):
                words[at] = rng.choice(["", "made-up", f"{words[at]} extra"])
        text = " ".join(words)
        nearest = min(TEMPLATES, key=lambda t: sum(map(_weight, (d[1:] for d in wording_differences(_words(t[1]), _words(text))))))
        found = max(find_notices(text), key=lambda f: f[2] - f[1])
        assert found[0] == nearest[0] == name


def test_short_wordings_and_long_texts():
    for text, name in [("This project is licensed under the MIT License.", "MIT"), ("Distributed under the terms of the Apache License 2.0", "Apache-2.0"), ("// SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause")]:
        assert [f[0] for f in find_notices(text)] == [name]
    text = "no permission was given " * 20_000 + "Released under the MIT License."
    (found,) = find_notices(text)
    assert text[found[1] :] == "under the MIT License."


def test_every_notice_of_a_passage_is_found():
    mit, apache, by = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "This work is licensed under CC BY 4.0."
    full = next(text for name, text in TEMPLATES if name == "MIT")
    names = {mit: "MIT", apache: "Apache-2.0", by: "CC-BY-4.0", full: "MIT"}
    for parts in ([mit, apache], [apache, mit], [mit, by, apache, full, mit]):
        assert [f[0] for f in find_notices(" ".join(parts))] == [names[p] for p in parts]


def test_changed_words_at_the_edges_count_once():
    notice = next(text for name, text in TEMPLATES if name == "CC0-1.0")
    changed = notice.replace("To the extent", "By the extent").replace("this work.", "this article")
    (found,) = find_notices(f"to {'x ' * 14}{changed} {'y ' * 14}work")
    assert found[0] == "CC0-1.0" and found[4] == ["-to", "-work"]
