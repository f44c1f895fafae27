"""Benchmark passages in a corpus, exact or lightly edited.

If a passage of m characters stands in a text with at most k edits, the two
share at least m - q + 1 - k * q of their q-grams, all near one diagonal of
text position against passage position.  Shared q-grams are therefore counted
in overlapping bands of diagonals; neighbouring bands that reach the bound are
joined and confirmed by an alignment within them.  Short passages get shorter
q-grams, so that the bound leaves room for all of their edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import texts

#: Bytes of a q-gram, at most.
GRAM = 12
#: Edits allowed for each hundred characters of a passage.
EDIT_PERCENT = 5
#: Bytes of benchmark text that are searched for in one pass over the corpus.
BLOCK_BYTES = 1 << 22
#: Places of q-grams that are counted, and diagonals that are aligned, at a time.
_COUNTED, _ALIGNED = 1 << 20, 1 << 16
_FILTER_BITS = 20
_FOLD = texts.LOWER.copy()
_FOLD[list(range(0x09, 0x0E))] = 0x20


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the size bytes that start at each place."""
    at = np.arange(max(len(data) - size + 1, 0))
    value = data.astype(np.uint64) + np.uint64(1)
    have, out, used = 1, None, 0
    for bit in range(size.bit_length()):
        if size >> bit & 1:
            own = value[used : used + len(at)]
            out = own.copy() if out is None else out * np.uint64(0x9FB21C651E98DF25) + own
            used += have
        if 2 * have <= size:
            value = value[:-have] * np.uint64(0xD6E8FEB86659FD93 + 2 * bit) + value[have:]
            have *= 2
    return texts.mix(out) if len(at) else np.zeros(0, np.uint64)


def align(passage: np.ndarray, region: np.ndarray, first: int, last: int) -> tuple[int, int]:
    """(edits, end) of the best place for passage in region whose diagonals lie from first to last.

    The passage must be used up; the region may go on before and after it.
    """
    diagonals = np.arange(first, last + 1)
    width, far = len(diagonals), len(passage) + len(region)
    costs = np.where((diagonals >= 0) & (diagonals <= len(region)), 0, far)
    steps = np.arange(width)
    for i, c in enumerate(passage):
        at = diagonals + i  # the region's character on this diagonal
        there = (at >= 0) & (at < len(region))
        match = np.full(width, far)
        match[there] = region[at[there]] != c
        new = costs + match
        new[:-1] = np.minimum(new[:-1], costs[1:] + 1)  # the passage's character is missing
        new[at + 1 > len(region)] = far
        new[at + 1 < 0] = far
        costs = np.minimum.accumulate(new - steps) + steps  # the region has characters more
        costs[at + 1 > len(region)] = far
    best = int(costs.argmin())
    return int(costs[best]), int(diagonals[best]) + len(passage)


@dataclass(frozen=True)
class Passages:
    """Benchmark texts with q-grams of one size, and the places of these."""

    gram: int
    items: list
    texts: list[np.ndarray]
    edits: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, items: list, bodies: list[bytes], edit_percent: int) -> list[Passages]:
        """The texts by the size of their q-grams, GRAM or what still leaves one whole between all edits."""
        sizes = [min(GRAM, len(b) // (len(b) * edit_percent // 100 + 1)) for b in bodies]
        found = []
        for gram in sorted(set(sizes)):
            own = [i for i, size in enumerate(sizes) if size == gram]
            found.append(cls._indexed(gram, [items[i] for i in own], [_FOLD[np.frombuffer(bodies[i], np.uint8)] for i in own], edit_percent))
        return found

    @classmethod
    def _indexed(cls, gram: int, items: list, folded: list[np.ndarray], edit_percent: int) -> Passages:
        sizes = np.array([len(f) for f in folded])
        edits = sizes * edit_percent // 100
        grams = [_grams(f, gram) for f in folded]
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        places = np.concatenate([np.arange(len(g)) for g in grams])[order]
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[flat >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(gram, items, folded, edits, sizes - gram + 1 - edits * gram, flat[order], owners, places, known)

    def _bands(self, at: np.ndarray, low: np.ndarray, n: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(region, shared): places that share a q-gram with each region (text, passage, band), counted once each."""
        entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        at = np.repeat(at, n)
        text, item = np.searchsorted(offsets, at, side="right") - 1, self.owners[entry]
        own = at + self.gram <= offsets[text + 1]
        at, text, item, entry = at[own], text[own], item[own], entry[own]
        band = (at - offsets[text] - self.places[entry]) // (self.edits[item] + 1)
        rows = np.stack([text * len(self.items) + item, band, at])
        # Entries of a place follow each other by passage and falling band.
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))] if len(at) else rows
        # Two bands cover each diagonal, so that some band holds all of a passage's diagonals.
        below = rows - np.array([[0], [1], [0]])
        again = np.append((below[:, :-1] == rows[:, 1:]).all(axis=0), False) if len(at) else np.zeros(0, bool)
        both = np.concatenate([rows[:2], below[:2, ~again]], axis=1)
        both = both[:, np.lexsort((both[1], both[0]))]
        first = np.flatnonzero(np.append(True, (both[:, 1:] != both[:, :-1]).any(axis=0))) if both.size else np.zeros(0, int)
        return both[:, first], np.diff(np.append(first, both.shape[1]))

    def _regions(self, folded: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, passage, first, last): joined bands that share enough q-grams, as diagonals."""
        grams = _grams(folded, self.gram)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.grams, grams[at]), np.searchsorted(self.grams, grams[at], side="right")
        n = high - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        if not len(at):
            return []
        cuts = np.flatnonzero(np.diff(np.cumsum(n) // _COUNTED)) + 1
        parts = [self._bands(*part, offsets) for part in zip(*(np.split(x, cuts) for x in (at, low, n)))]
        regions, shared = np.concatenate([r for r, _ in parts], axis=1), np.concatenate([s for _, s in parts])
        if not len(shared):
            return []
        order = np.lexsort((regions[1], regions[0]))
        (pair, band), shared = regions[:, order], shared[order]
        first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (band[1:] != band[:-1])))
        pair, band, shared = pair[first], band[first], np.add.reduceat(shared, first)
        enough = shared >= self.bounds[pair % len(self.items)]
        pair, band = pair[enough], band[enough]
        first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (band[1:] > band[:-1] + 2))) if len(pair) else np.zeros(0, int)
        last = np.append(first[1:], len(pair))[: len(first)] - 1
        text, item = np.divmod(pair[first], len(self.items))
        size = self.edits[item] + 1
        return list(zip(text.tolist(), item.tolist(), (band[first] * size).tolist(), ((band[last] + 2) * size).tolist()))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, passage, start, end, edits) for the best place of each passage in each text, in bytes."""
        folded = _FOLD[data]
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, p, begin, stop in self._regions(folded, offsets):
            k, passage = int(self.edits[p]), self.texts[p]
            for first in range(begin, stop, _ALIGNED):
                most = min(k, found[t, p][2] - 1) if (t, p) in found else k
                if most < 0:
                    break
                last = min(first + _ALIGNED, stop)
                low = max(first - k, 0)
                region = folded[offsets[t] + low : min(offsets[t + 1], offsets[t] + last + k + len(passage) + k)]
                start = region.tobytes().find(passage.tobytes())
                if start >= 0:
                    found[t, p] = (low + start, low + start + len(passage), 0)
                    break
                edits, end = align(passage, region, first - k - low, last + k - low)
                if edits <= most:
                    back = region[:end][::-1]
                    _, length = align(passage[::-1], back, -k, k)
                    found[t, p] = (low + end - min(length, end), low + end, edits)
        return [(t, p, *place) for (t, p), place in found.items()]


def passage_blocks(benchmark: DataFrame, id_col: str, text_col: str, edit_percent: int, least_bytes: int) -> Iterator[list[Passages]]:
    """The distinct benchmark texts of at least least_bytes, in blocks of about BLOCK_BYTES."""
    rows = benchmark.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).where(F.octet_length("text") >= least_bytes)
    items, bodies, size = [], [], 0
    for item, text in rows.distinct().toLocalIterator():
        items.append(item)
        bodies.append(text.encode())
        size += len(bodies[-1])
        if size >= BLOCK_BYTES:
            yield Passages.of(items, bodies, edit_percent)
            items, bodies, size = [], [], 0
    if items:
        yield Passages.of(items, bodies, edit_percent)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", edit_percent: int = EDIT_PERCENT) -> DataFrame:
    """(id, item, start, end, edits): each benchmark text that stands in a document, at its best place.

    The whole benchmark text must be there with at most edit_percent edits a
    hundred bytes; case and the kind of white space do not count.  Places are
    byte offsets in the document.  Null and empty texts match nothing.  The corpus is read once for every BLOCK_BYTES of
    benchmark text, whose index each task gets.
    """
    kinds = [docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()]
    schema = f"id {kinds[0]}, item {kinds[1]}, start long, end long, edits int"
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    out = spark.createDataFrame([], schema)
    for n, block in enumerate(passage_blocks(benchmark, item_col, text_col, edit_percent, 1)):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value
            for batch in batches:
                for rows, data, offsets in texts.text_slices(batch, "text"):
                    if found := [(t, passages.items[p], *place) for passages in own for t, p, *place in passages.find(data, offsets)]:
                        text, items, start, end, edits = map(list, zip(*found))
                        yield pa.record_batch({"id": rows.column("id").take(pa.array(text)), "item": pa.array(items), "start": start, "end": end, "edits": pa.array(edits, pa.int32())})

        found = given.mapInArrow(search, schema)
        out = out.unionByName(found) if n else found
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", edit_percent: int = EDIT_PERCENT, least_bytes: int = GRAM) -> DataFrame:
    """The rows of docs in which no benchmark text stands, all columns unchanged.

    Null and empty texts stay.  Benchmark texts under least_bytes, such as
    single words, do not count: they stand in any text by chance.
    """
    for block in passage_blocks(benchmark, item_col, text_col, edit_percent, least_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, offsets in texts.text_slices(batch, text_col):
                    clean = np.ones(rows.num_rows, bool)
                    clean[[found[0] for passages in shared.value for found in passages.find(data, offsets)]] = False
                    yield rows.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark text found in a document, and where."""
    return benchmark_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
