"""Removal of passages that repeat anywhere in a corpus.

A window is a number of consecutive words of one text.  Every word covered by
a window whose words also start somewhere else, in the same text or another,
is removed.  Grouping every window of a corpus exactly would shuffle a row per
word, so three passes share the work:

1. Each window is stood for by its anchor, the short word sequence within it
   that hashes lowest.  Equal windows have equal anchors, and neighbouring
   windows mostly share one, so there are few.  Each task counts its anchors
   in a count-min sketch, kept as the cells it has touched; Spark merges these
   sketches by adding cells up.
2. Cells counted twice or more are sent to all tasks as bit maps of a fixed
   size.  The sketch itself is never sent, so it has many more cells, and only
   repeated anchors fill the maps.  A sketch only overestimates, so a window
   whose anchor it counts once is unique and goes no further.  All others are
   grouped exactly.  Of equal windows that one task meets, only one joins its
   group, on behalf of all, so that a passage in every text stays a small group.
3. The positions of repeated windows go back to their texts.

A corpus that fills the maps only sends more windows to the second pass;
the result is the same for every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm import texts
from starledger.llm.bitmaps import bit_map, is_set
from starledger.llm.storage import saved

#: Words of an anchor.
ANCHOR_WORDS = 8
#: Bits of the map for each of the two rows of the sketch, as a power of two; 2**27 are 16 MB.
SKETCH_BITS = 27
#: The sketch has 2**_FINER times as many cells as the maps have bits.
_FINER = 9
#: Anchors that a task gathers before it merges equal cells.
_HELD = 1 << 21
#: Windows that a task gathers before it merges equal ones.
_HELD_WINDOWS = 1 << 18


def _window_anchors(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, text, anchor of each window, anchors once for each place where they stand)."""
    starts, text = texts.run_starts(bounds, width)
    if not len(starts):
        return starts, text, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    size = min(ANCHOR_WORDS, width)
    at = np.arange(len(words) - size + 1)
    grams = texts.span_hashes(words, at, at + size, "words")
    lowest = texts.sliding(grams, width - size + 1, np.minimum)
    # A place counts when some window of its own text that covers it has it as the lowest.
    own = np.zeros(len(lowest), np.uint64)
    own[starts] = lowest[starts]
    padded = np.concatenate([np.zeros(width - size, np.uint64), own, np.zeros(width - size, np.uint64)])
    highest = texts.sliding(padded, width - size + 1, np.maximum)
    return starts, text, lowest[starts], grams[(highest == grams) & (highest > 0)]


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each anchor in either row of the sketch."""
    low = np.uint64((1 << bits) - 1)
    return (anchors & low).astype(np.int64), ((texts.mix(anchors) & low) | np.uint64(1 << bits)).astype(np.int64)


def _sketch(docs: DataFrame, text_col: str, width: int, bits: int) -> DataFrame:
    """(cell, n): how often each touched cell of the merged sketch with 2**bits cells a row was counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def merged() -> pa.RecordBatch:
            cells, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.record_batch({"cell": cells, "n": np.minimum(n, 2).astype(np.int32)})

        for batch in batches:
            for _, data, offsets in texts.text_slices(batch, text_col):
                starts, ends, bounds = texts.word_spans(data, offsets)
                held += _cells(_window_anchors(texts.word_hashes(data, starts, ends), bounds, width)[3], bits)
                if sum(map(len, held)) > _HELD:
                    yield merged()
        if held:
            yield merged()

    return docs.select(text_col).mapInArrow(count, "cell long, n int").groupBy("cell").agg(F.sum("n").alias("n"))


def _one_for_all(key: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(group, n) of windows: of equal ones the first keeps its key and counts twice.

    The others count twice as well, each in a group of its own.
    """
    order = np.argsort(key, kind="stable")
    same = np.append(False, (key[order][1:] == key[order][:-1]) & (check[order][1:] == check[order][:-1]))
    n = np.ones(len(key), np.int32)
    n[order[same | np.append(same[1:], False)]] = 2
    others = order[same]
    group = key.copy()
    group[others] ^= texts.mix(others.astype(np.uint64) + np.uint64(1))
    return group, n


def repeated_windows(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text", sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(row_key, id, starts): sorted first words of each text's repeated windows.

    row_key is a hash of id and text, so that rows that share an id stay
    apart.  Texts without repeated windows have no row.
    """
    finest = sketch_bits + _FINER
    row = F.shiftright("cell", finest) * (1 << sketch_bits)
    counted = _sketch(docs, text_col, width, finest).where("n > 1")
    repeated = bit_map(counted.select((row + F.col("cell") % (1 << sketch_bits)).alias("cell")), sketch_bits + 1)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = repeated.value
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> pa.RecordBatch:
            key, check, row_key, start = map(np.concatenate, zip(*held))
            held.clear()
            group, n = _one_for_all(key, check)
            return pa.record_batch({"key": group.view(np.int64), "check": check.view(np.int32), "row_key": row_key, "start": start, "n": n})

        for batch in batches:
            for rows, data, offsets in texts.text_slices(batch, text_col):
                begins, ends, bounds = texts.word_spans(data, offsets)
                words = texts.word_hashes(data, begins, ends)
                starts, text, anchors, _ = _window_anchors(words, bounds, width)
                first, second = _cells(anchors, sketch_bits)
                keep = np.flatnonzero(is_set(flags, first))
                keep = keep[is_set(flags, second[keep])]
                if len(keep):
                    starts, text = starts[keep], text[keep]
                    key = texts.span_hashes(words, starts, starts + width, "words")
                    check = (texts.span_hashes(words, starts, starts + width, "check") >> np.uint64(32)).astype(np.uint32)
                    held.append((key, check, rows.column("row_key").to_numpy()[text], (starts - bounds[text]).astype(np.int32)))
                    if sum(len(own[0]) for own in held) > _HELD_WINDOWS:
                        yield merged()
        if held:
            yield merged()

    keyed = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(text_col))
    found = keyed.mapInArrow(candidates, "key long, check int, row_key long, start int, n int")
    same = Window.partitionBy("key", "check")
    return (
        found.withColumn("n", F.sum("n").over(same))
        .where("n > 1")
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
    )


def remove_repeated_passages(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text", sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """(id, kept, n_words, n_removed): each text without the words of repeated windows.

    kept joins the remaining words by single spaces.  Words are runs of bytes
    other than ASCII white space, compared unchanged.  A null or empty text, or
    one shorter than a window, has nothing removed; identical rows count as
    repeats of each other.  There is one result row per input row; other
    columns are not read.
    """
    marks = saved(repeated_windows(docs, width, id_col, text_col, sketch_bits), "repeated-windows")
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, marked in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if marked.is_valid:
                    edges = np.zeros(len(words) + 1, np.int32)
                    starts = marked.values.to_numpy()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + width, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                kept.append(b" ".join(words))
                n_removed.append(n_words[-1] - len(words))
            yield pa.record_batch({"id": batch.column("id"), "kept": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": n_words, "n_removed": n_removed})

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        keyed.join(marks, "row_key", "left")
        .select("id", "text", "starts")
        .mapInArrow(cut, f"id {kind}, kept string, n_words long, n_removed long")
        .withColumnRenamed("id", id_col)
    )


def repeated_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeated passages of 35 words cover, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    cut = remove_repeated_passages(docs, 35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


