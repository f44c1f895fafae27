"""Merkle proofs against a plain tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from starledger.llm.manifest import proofs, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and per leaf its (before, after) siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            path.append(("".join(run[: i % 16]), "".join(run[i % 16 + 1 :])))
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]))
    trees = [sorted((r for r in rows if r[3] == s), key=order) for s in sources]
    grown = [climb([leaf(*r[:5]) for r in tree]) for tree in trees]
    root, tops = climb([subroot for subroot, _ in grown])
    out = []
    for tree, (subroot, paths), top in zip(trees, grown, tops):
        for row, path in zip(tree, paths):
            doc_id, text = row[:2]
            shown = text.lower() if text and doc_id is not None and doc_id % 5 == 0 else text
            folded = leaf(doc_id, shown, *row[2:5])
            for before, after in path + top:
                folded = sha(before, folded, after)
            out.append((doc_id, leaf(*row[:5]), subroot, root, sha(*[a + b for a, b in path + top]), folded, folded == root))
    return out


def check(spark, rows):
    """Every fifth id is shown with its text in lower case, which most proofs must reject."""
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    digest = lambda text: row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    shown = F.when(F.col("doc_id") % 5 == 0, digest(F.lower("text")))
    got = proofs(docs.select(F.col("doc_id").alias("id"), F.col("source").alias("grouping"), digest(F.col("text")).alias("leaf"), shown.alias("shown"), F.lit("kept apart").alias("tree")))
    assert got.columns == ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    got = sorted((tuple(r) for r in got.collect()), key=key)
    assert got == (sorted(expected(rows), key=key) if rows else [])
    return got


def test_proofs_match_a_plain_tree(spark):
    rows = [(i, f"Text {i}" if i % 3 else f"small É {i}", "en", "large", 7) for i in range(600)]
    rows += [(1000 + i, "Ab", None, s, None) for i, s in enumerate(["b"] * 17 + ["a"] * 16 + ["Z", "é", None, ""])]
    rows += [(2000 + i, "Ab", "de", f"s{i}", 1) for i in range(14)]
    rows += [(None, None, None, None, None), (3000, "", "", "", 0), (3001, "Word " * 50_000, "en", "b", 9)] + [(3002, "Same", "en", "copies", 4)] * 40
    got = check(spark, rows)
    assert {r[6] for r in got} == {True, False}


@pytest.mark.parametrize("rows", [[], [(5, "One", "en", "a", 3)]])
def test_no_rows_and_one_row(spark, rows):
    check(spark, rows)
