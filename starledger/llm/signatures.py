"""Near copies by a multi-index Hamming join of MinHash signatures.

The signature of a document holds, for each of several hash functions, the
lowest bits of the least hash of its shingles.  Similar documents agree in
most of these symbols.  The signature is cut into so many chunks that two
documents within the greatest distance looked for differ in at most one symbol
of some chunk; every way to leave out one symbol of a chunk is therefore a key,
and no such pair fails to share one.

All documents of a key are compared with the first of them.  Keys that still
hold documents of different groups after that are compared in blocks, each pair
within them.  What lies within the distance forms candidate groups, whose links
are then confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import texts
from starledger.llm.components import components
from starledger.llm.near_copies import chosen_sets, keyed_texts, set_hash, shingle_sets, true_links
from starledger.llm.storage import discard, saved

#: Symbols of a signature, of 16 bits each.
SYMBOLS = 64
#: Chance that the signatures of two documents just similar enough lie further apart than is looked for.
MISSED = 1e-5
#: Documents of a key that are compared with each other in one piece.
PIECE = 512
#: Rows of keys with few documents that share a task's block.
_BLOCK_ROWS = 1 << 12
_SEEDS = np.random.default_rng(20250211).integers(1, 2**63, (2, SYMBOLS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def chunks(percent: int) -> tuple[np.ndarray, int]:
    """(bounds of the chunks, greatest distance) for documents with a Jaccard similarity of percent or more.

    A symbol differs with the chance that the similarity leaves, so the number
    of differing symbols is binomial.  With n chunks, up to 2 n - 1 of them leave
    a chunk with one at most.
    """
    p = 1 - percent / 100
    missed = lambda r: sum(comb(SYMBOLS, k) * p**k * (1 - p) ** (SYMBOLS - k) for k in range(r + 1, SYMBOLS + 1))
    n = next((n for n in range(1, SYMBOLS // 2) if missed(2 * n - 1) < MISSED), SYMBOLS // 2)
    return np.arange(n + 1) * SYMBOLS // n, 2 * n - 1


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The symbols of each set, none of which is empty."""
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    elements = np.concatenate(sets)
    least = [np.minimum.reduceat((elements ^ flip) * factor, starts) for flip, factor in _SEEDS.T]
    return (texts.mix(np.stack(least, axis=1)) >> np.uint64(48)).astype(np.uint16)


def _symbols(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """(id, row_key, n, node, signature) per document; equal sets have equal nodes, an empty set has none."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in texts.text_slices(batch, "text"):
                sets = list(shingle_sets(data, offsets, words))
                filled = [s for s in sets if len(s)]
                signed = iter(signatures(filled) if filled else ())
                yield pa.record_batch(
                    {
                        "id": rows.column("id"),
                        "row_key": rows.column("row_key"),
                        "n": pa.array([len(s) for s in sets], pa.int64()),
                        "node": pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
                        "signature": pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
                    }
                )

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, row_key long, n long, node long, signature binary")


def _keys(nodes: DataFrame, percent: int) -> DataFrame:
    """(key, node): one key for each symbol that its chunk can do without."""
    bounds, _ = chunks(percent)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = texts.mix((_symbols(batch.column("signature")).astype(np.uint64) + np.uint64(1)) * _SEEDS[0])
                whole = np.add.reduceat(own, bounds[:-1], axis=1)
                keys = texts.mix(np.repeat(whole, np.diff(bounds), axis=1) - own + _SEEDS[1])
                yield pa.record_batch({"key": keys.ravel().view(np.int64), "node": np.repeat(batch.column("node").to_numpy(), SYMBOLS)})

    return nodes.select("node", "signature").mapInArrow(spread, "key long, node long")


def _close(pairs: DataFrame, nodes: DataFrame, distance: int) -> DataFrame:
    """The pairs (a, b) whose signatures differ in at most distance symbols."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = (_symbols(batch.column("one")) != _symbols(batch.column("other"))).sum(axis=1)
                yield batch.select(["a", "b"]).filter(pa.array(apart <= distance))

    signed = pairs.join(nodes.select(F.col("node").alias("a"), F.col("signature").alias("one")), "a")
    signed = signed.join(nodes.select(F.col("node").alias("b"), F.col("signature").alias("other")), "b")
    return signed.select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _joined(table: pa.Table, distance: int) -> pa.Table:
    """Pairs that join different groups of a block (key, node, joined, signature), no more than it takes to join them."""
    table = table.sort_by("key")
    keys, nodes = table.column("key").to_numpy(), table.column("node").to_numpy()
    signs = _symbols(table.column("signature").combine_chunks())
    _, group = np.unique(table.column("joined").to_numpy(), return_inverse=True)
    root = list(range(len(group)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    found: list[tuple[int, int]] = []
    first = np.arange(len(keys))
    for step in range(1, len(keys)):
        first = first[first + step < len(keys)]
        first = first[keys[first] == keys[first + step]]
        if not len(first):
            break
        apart = first[group[first] != group[first + step]]
        near = apart[(signs[apart] != signs[apart + step]).sum(axis=1) <= distance]
        for i in near.tolist():
            one, other = find(group[i]), find(group[i + step])
            if one != other:
                root[one] = other
                found.append((nodes[i], nodes[i + step]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _rest(shared: DataFrame, linked: DataFrame, nodes: DataFrame, distance: int) -> DataFrame:
    """Close pairs between groups that still meet in a key of shared (key, node)."""
    labelled = shared.join(linked, "node", "left").withColumn("joined", F.coalesce("component", "node")).drop("component")
    labelled = saved(labelled, "labelled-keys")
    mixed = labelled.groupBy("key").agg(F.min("joined").alias("least"), F.max("joined").alias("most"), F.count(F.lit(1)).alias("n"))
    mixed = saved(mixed.where("least <> most").select("key", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces")), "mixed-keys")
    rows = labelled.join(mixed, "key").withColumn("own", F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int"))
    # A piece meets every other piece of its key in a block of the two.
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    together = F.pmod("key", F.lit(mixed.count() // (_BLOCK_ROWS // 4) + 1))
    block = F.when(F.col("pieces") == 1, F.xxhash64(together)).otherwise(F.xxhash64("key", F.least("own", "met"), F.greatest("own", "met")))
    blocks = rows.select(block.alias("block"), "key", "node", "joined").join(nodes.select("node", "signature"), "node")
    return blocks.groupBy("block").applyInArrow(lambda table: _joined(table, distance), "a long, b long")


def candidate_groups(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, component) of nodes (node, signature) that are joined by pairs of close signatures."""
    _, distance = chunks(percent)
    keys = _keys(nodes, percent)
    met = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last").select("key", "first")
    shared = saved(keys.join(met, "key"), "shared-keys")
    pairs = shared.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    close = saved(_close(pairs, nodes, distance), "close-pairs")
    linked = components(close)
    rest = saved(_rest(shared.select("key", "node"), linked, nodes, distance), "further-pairs")
    return linked if rest.isEmpty() else components(close.unionByName(rest))


def signature_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) per document.

    Two documents link when their sets of word shingles have a Jaccard
    similarity of at least percent; component_id is the smallest id reachable
    over links, the document's own included, and kept marks the documents that
    have their own.  A text with fewer words is one shingle; documents without
    words link with nothing, repeated rows with each other.  Other columns are
    not read.  Every link is confirmed on the full sets; a pair just similar
    enough goes unseen with a chance of MISSED, closer ones with far less.
    """
    keyed = keyed_texts(docs, id_col, text_col)
    signed = saved(_signed(keyed, words), "signed-documents")
    nodes = saved(signed.where("node is not null").groupBy("node").agg(F.min_by("signature", "row_key").alias("signature"), F.min("row_key").alias("row_key")), "signed-nodes")
    groups = candidate_groups(nodes, percent)
    samples = saved(nodes.select("node", "row_key").join(groups, "node"), "samples")
    sets = saved(chosen_sets(keyed, samples, words), "shingle-sets")
    links = saved(true_links(samples, sets, percent), "links")
    discard(sets)
    linked = components(links)
    own = signed.select("id", "n", "node").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = own.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    found = own.join(least, "component", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
    return found.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def two_word_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of distinct two-word shingles, its group at a similarity of 0.8, and whether it stays."""
    return signature_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), 2, 80)
