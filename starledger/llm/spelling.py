"""Spelling variants: words that differ by one letter, found by walking a trie of all words.

The trie is a table of edges that lead from a node by the next letters of a
word to another node.  A state of the walk is a word, its position in it, the
node reached and the edit made.  A word follows its own path without looking
anything up; where it leaves out or replaces a letter, a state begins, and all
states then follow the rest of their words through the edge table, level by
level.  Those that arrive at the end of a word have found a neighbour.

Three things keep the walk narrow.  Edits are made in the second half of a
word only, once for the words and once for the words read backwards, so that a
node holds few words when a state begins.  No state begins beyond the letters
that a word shares with its neighbours in sorted order, as no other word goes
on from there.  And an edge takes several letters, half of those left if that
is more, so a word of a million letters needs twenty levels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm import texts
from starledger.llm.storage import saved

#: Letters that an edge takes at least, where so many are left.
EDGE_LETTERS = 4
#: Distinct words that a task counts before it passes them on.
_COUNTED = 1 << 18
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def word_counts(docs: DataFrame, text_col: str, letters: int, least: int) -> DataFrame:
    """(word, n): longest runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, letters or more long, that occur least times or more."""
    run = re.compile(f"[a-zÀ-ÿ]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    seen.update(run.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(seen) > _COUNTED:
                    yield counted()
                    seen.clear()
        yield counted()

    counts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _shared(a: str, b: str) -> int:
    """Letters that a and b begin with in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) for every value from first to last, both included, of each row."""
    n = np.maximum(last - first + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row]


class _Paths:
    """Nodes and labels along the paths of some words, by row and position."""

    def __init__(self, paths: list[str], sides: np.ndarray):
        self.sizes = np.array([len(p) for p in paths], np.int64)
        self.letters = np.frombuffer("".join(paths).encode("utf-32-le"), np.uint32)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._sides = sides.astype(np.uint64) * _STEPS[2]
        self._values = texts.mix(self.letters.astype(np.uint64) * _STEPS[0])

    def letter(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.letters[self._starts[row] + at].astype(np.int32)

    def node(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        own = texts.span_hashes(self._values, self._starts[row], self._starts[row] + at, "words")
        return texts.mix(own + at.astype(np.uint64) * _STEPS[1] + self._sides[row]).view(np.int64)

    def after(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the edge that begins at a position ends."""
        left = self.sizes[row] - at
        return at + np.maximum(np.minimum(left, EDGE_LETTERS), (left + 1) // 2)

    def label(self, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The letters of the edge that begins at a position, and how many are left of the word."""
        begin = self._starts[row]
        own = texts.span_hashes(self._values, begin + at, begin + self.after(row, at), "words")
        return texts.mix(own + (self.sizes[row] - at).astype(np.uint64) * _STEPS[1]).view(np.int64)


def _walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges, and states that have just made their edit, of sorted batches of path, backwards and id.

    letter is the one left out by a state, the one replaced by an edge, or 0;
    target is an edge's next node, or the id of the word that ends there, and
    the own id of a state; rest holds the labels that a state has yet to follow.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch.column("path").to_pylist()
        ids = batch.column("id").to_numpy()
        own = _Paths(paths, batch.column("backwards").to_numpy(zero_copy_only=False))
        common = np.array([_shared(a, b) for a, b in zip(paths, paths[1:])], np.int64)
        # The neighbours of a batch's first and last word are not known, so these may leave their path anywhere.
        deep = np.maximum(np.append(own.sizes[0], common), np.append(common, own.sizes[-1]))

        row, at = _ranges(own.sizes // 2, np.minimum(deep, own.sizes - 1))
        swaps = {"node": own.node(row, at), "label": own.label(row, at + 1), "letter": own.letter(row, at)}
        ends = own.after(row, at + 1)
        rest: list[list[int]] = [[] for _ in row]
        open_, place = np.flatnonzero(ends < own.sizes[row]), ends
        while len(open_):
            for i, label in zip(open_.tolist(), own.label(row[open_], place[open_]).tolist()):
                rest[i].append(label)
            place = place.copy()
            place[open_] = own.after(row[open_], place[open_])
            open_ = open_[place[open_] < own.sizes[row[open_]]]
        yield pa.record_batch({"state": pa.array(np.ones(len(row), bool)), **swaps, "target": ids[row], "ends": pa.array(np.zeros(len(row), bool)), "rest": pa.array(rest, pa.list_(pa.int64()))})

        def edges(row: np.ndarray, after: np.ndarray, columns: dict) -> pa.RecordBatch:
            last = after == own.sizes[row]
            columns |= {"target": np.where(last, ids[row], own.node(row, after)), "ends": pa.array(last), "rest": pa.nulls(len(row), pa.list_(pa.int64()))}
            return pa.record_batch({"state": pa.array(np.zeros(len(row), bool)), **columns})

        yield edges(row, ends, swaps)
        steps = [_ranges(own.sizes // 2, np.minimum(deep, own.sizes)), (row[ends < own.sizes[row]], ends[ends < own.sizes[row]])]
        row, at = (np.concatenate(both) for both in zip(*steps))
        while len(row):
            row, at = np.unique(np.stack([row, at]), axis=1)
            after = own.after(row, at)
            yield edges(row, after, {"node": own.node(row, at), "label": own.label(row, at), "letter": np.zeros(len(row), np.int32)})
            row, at = row[after < own.sizes[row]], after[after < own.sizes[row]]


def near_words(words: DataFrame) -> DataFrame:
    """(id, near): pairs of words (id, word) that differ by one inserted, deleted or replaced code point, in both orders."""
    paths = words.select("id", F.lit(False).alias("backwards"), F.col("word").alias("path"))
    paths = paths.unionByName(words.select("id", F.lit(True).alias("backwards"), F.reverse("word").alias("path")))
    by = ["backwards", "path"]
    walks = paths.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(_walks, "state boolean, node long, label long, letter int, target long, ends boolean, rest array<long>")
    walks = saved(walks.select("state", F.xxhash64("node", "label").alias("key"), "letter", "target", "ends", "rest"), "trie-walks")

    edges = walks.where("not state").select("key", F.col("letter").alias("replaced"), F.col("target").alias("next"), "ends")
    edges = edges.where("ends").unionByName(edges.where("not ends").distinct()).drop("ends")  # words share the edges that end at none
    frontier = walks.where("state").select("key", "letter", F.col("target").alias("id"), "rest")
    levels = frontier.agg(F.max(F.size("rest"))).first()[0]
    frontier = frontier.join(edges, "key").where("letter <> replaced").select("id", "next", "rest")
    found = None
    for _ in range((levels or 0) + 1):
        frontier = saved(frontier, "trie-frontier")
        ended = frontier.where(F.size("rest") == 0).select("id", F.col("next").alias("near"))
        found = found.unionByName(ended) if found else ended
        going = frontier.where(F.size("rest") > 0).select(F.xxhash64("next", F.col("rest")[0]).alias("key"), "id", F.slice("rest", F.lit(2), F.size("rest")).alias("rest"))
        frontier = going.join(edges.where("replaced = 0"), "key").select("id", "next", "rest")
    return found.unionByName(found.select(F.col("near").alias("id"), F.col("id").alias("near"))).where("id <> near").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(id, root): where the forms (id, form) lead to; each round doubles the steps taken."""
    hops = forms.select("id", F.col("form").alias("root"))
    while True:
        onward = hops.select(F.col("id").alias("root"), F.col("root").alias("onward"))
        hops = saved(hops.join(onward, "root", "left").select("id", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "forms")
        if hops.where("moved").isEmpty():
            return hops.drop("moved")
        hops = hops.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", letters: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) per distinct word of letters code points or more that occurs least times or more.

    Words are longest runs of A-Z, a-z and U+00C0 to U+00FF of whole texts,
    with A-Z lower-cased; null and empty texts have none, repeated rows count
    each time and other columns are not read.  n counts a word's occurrences
    and n_near its near words, which differ by exactly one inserted, deleted or
    replaced code point.  form is the near word that occurs most, the smallest
    of equals in code-point order, if it occurs times as often as the word or
    more; else null.  root is the word that the forms lead to in the end.
    Words are compared by 64-bit hashes of their letters.
    """
    words = saved(word_counts(docs, text_col, letters, least).select(F.xxhash64("word").alias("id"), "word", "n"), "words")
    pairs = saved(near_words(words), "near-words")
    best = F.min(F.struct((-F.col("n")).alias("less"), "word", F.col("near").alias("form")))
    near = pairs.join(words.withColumnRenamed("id", "near"), "near").groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    chosen = [F.when(frequent, F.col(f"best.{c}")).alias(name) for c, name in (("word", "form"), ("form", "form_id"))]
    judged = saved(words.join(near, "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *chosen, F.when(frequent, -F.col("best.less")).alias("form_n")), "judged-words")
    roots = _last_forms(judged.where("form_id is not null").select("id", F.col("form_id").alias("form")))
    named = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return judged.join(named, "id", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
