"""Token ids of a corpus in packed files, and their reader.

A token file set is a folder of Parquet files, so any store that Spark reads
will do and a failed task leaves nothing behind.  Each row is a segment: whole
documents in ascending order of id, with their ids and lengths, and one binary
value that packs their token ids:

    count u4, blocks u4, then for each block its start in the value u4,
    minimum u4, exceptions u2 and width u1, then the blocks.

A block holds BLOCK ids less their minimum, packed at a width in bits that
suits most of them.  Ids that are too wide follow as exceptions: positions u2,
then values u4.  All numbers are little-endian.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm import texts
from starledger.session import scratch_path

#: Ids of a block, a multiple of 64.
BLOCK = 1024
#: Share of a block's ids that its width must hold.
PERCENTILE = 97
#: Ids after which a segment ends with the document.
SEGMENT_IDS = 1 << 18
_SLOT_BITS = 22
_POOL = 1 << 23


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values below 2**width as rows of bytes."""
    cells = values.astype(np.uint64).reshape(-1, 64)
    out = np.zeros((len(cells), width), np.uint64)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        out[:, word] |= cells[:, i] << np.uint64(bit)
        if bit + width > 64:
            out[:, word + 1] |= cells[:, i] >> np.uint64(64 - bit)
    return out.reshape(len(values), -1).view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.view(np.uint64).reshape(-1, width)
    out = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        own = words[:, word] >> np.uint64(bit)
        if bit + width > 64:
            own = own | words[:, word + 1] << np.uint64(64 - bit)
        out[:, i] = own & mask
    return out.reshape(len(packed), -1)


def pack_ids(ids: np.ndarray) -> bytes:
    """32-bit ids as one packed value."""
    n = -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(2, "<u4").tobytes()
    padded = np.append(ids, np.full(n * BLOCK - len(ids), ids[-1])).astype(np.uint32).reshape(n, BLOCK)
    least = padded.min(axis=1)
    rest = padded - least[:, None]
    bound = np.partition(rest, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.ceil(np.log2(bound + 1.0)).astype(np.uint8)
    block, place = np.nonzero(rest >> widths[:, None].astype(np.uint32)) if widths.max() < 32 else (np.zeros(0, int), np.zeros(0, int))
    exceptions = np.bincount(block, minlength=n)
    sizes = widths.astype(np.int64) * (BLOCK // 8) + 6 * exceptions
    starts = 8 + 11 * n + np.cumsum(sizes) - sizes
    out = np.zeros(int(starts[-1] + sizes[-1]), np.uint8)
    head = [np.array([len(ids), n], "<u4"), starts.astype("<u4"), least.astype("<u4"), exceptions.astype("<u2"), widths]
    out[: 8 + 11 * n] = np.concatenate([h.view(np.uint8) for h in head])
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        packed = _pack(rest[own] & np.uint32((1 << width) - 1), width)
        out[starts[own][:, None] + np.arange(packed.shape[1])] = packed
    if len(block):
        rank = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
        at = starts[block] + widths[block].astype(np.int64) * (BLOCK // 8)
        out[(at + 2 * rank)[:, None] + np.arange(2)] = place.astype("<u2").view(np.uint8).reshape(-1, 2)
        out[(at + 2 * exceptions[block] + 4 * rank)[:, None] + np.arange(4)] = rest[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes()


def unpack_ids(value: bytes) -> np.ndarray:
    data = np.frombuffer(value, np.uint8)
    count, n = data[:8].view("<u4").tolist()
    if not n:
        return np.zeros(0, np.uint32)
    ends = 8 + np.array([4, 8, 10, 11]) * n
    starts, least = data[8 : ends[0]].view("<u4").astype(np.int64), data[ends[0] : ends[1]].view("<u4")
    exceptions, widths = np.frombuffer(data[ends[1] : ends[2]].tobytes(), "<u2").astype(np.int64), data[ends[2] : ends[3]]
    out = np.zeros((n, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        out[own] = _unpack(data[starts[own][:, None] + np.arange(width * BLOCK // 8)], width)
    for i in np.flatnonzero(exceptions).tolist():
        at, e = int(starts[i]) + int(widths[i]) * BLOCK // 8, int(exceptions[i])
        out[i, np.frombuffer(value, "<u2", e, at)] = np.frombuffer(value, "<u4", e, at + 2 * e)
    return (out + least[:, None]).reshape(-1)[:count]


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes to hash, starts, ends, bounds) of pieces whose token ids do not depend on what stands around them.

    A piece is a word, or a run of letters or of other characters within a
    word of plain Latin text.  Plain pieces are hashed in lower case.
    """
    starts, ends, bounds = texts.word_spans(data, offsets)
    after_c3 = np.append(False, data[:-1] == 0xC3)
    latin = (data == 0xC3) | after_c3 & (data >= 0x80) & (data != 0x97) & (data != 0xB7)
    letter = _LETTER[data] | latin
    plain = letter | (data < 0x80) & (data != 0x27) & (data != 0x3C)
    odd = np.append(0, np.cumsum(~plain))
    whole = odd[ends] > odd[starts]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[whole]] += 1
    edges[ends[whole]] -= 1
    kept = np.cumsum(edges[:-1]) > 0
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    turns = np.append(False, letter[1:] != letter[:-1]) & ~kept & (np.cumsum(inside[:-1]) > 0)
    turns[starts] = False
    cuts = np.flatnonzero(turns)
    both = np.sort(np.concatenate([starts, cuts]))
    return np.where(kept, data, texts.LOWER[data]), both, np.sort(np.concatenate([ends, cuts])), np.searchsorted(both, offsets)


class CachedTokenizer:
    """Token ids of many texts, each piece encoded once while it stays in a table of a fixed size.

    For tokenizers that split at white space and between letters and other
    characters and fold case, as word-level BPE files do.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.model, self.spelling = self.tokenizer.model, {ord(c): self._spelled(c) for c in map(chr, range(256)) if _LETTERS.fullmatch(c)}
        self.hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.starts, self.sizes = np.zeros(1 << _SLOT_BITS, np.int32), np.zeros(1 << _SLOT_BITS, np.int32)
        self.pool, self.used = np.zeros(_POOL, np.uint32), 1
        self.pool[0] = end_id

    def _spelled(self, letter: str) -> str:
        """How the model gets to see a letter: folded, and a character for each of its bytes."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        folded = normalizer.normalize_str(letter) if normalizer else letter
        return "".join(part for part, _ in splitter.pre_tokenize_str(folded)) if splitter else folded

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces, number of ids of each): runs of letters go straight to the model, other pieces through every step."""
        found = [None if _LETTERS.fullmatch(p) is None else [t.id for t in self.model.tokenize(p.translate(self.spelling))] for p in pieces]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i in range(0, len(others), 200):
            batch = others[i : i + 200]
            own = self.tokenizer.encode([pieces[j] for j in batch], is_pretokenized=True, add_special_tokens=False)
            own_ids, ends = own.ids, np.searchsorted(own.word_ids, np.arange(len(batch)), side="right").tolist()
            for j, a, b in zip(batch, [0, *ends], ends):
                found[j] = own_ids[a:b]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each followed by the end id; number of ids of each text)."""
        hashed, starts, ends, bounds = _pieces(data, offsets)
        hashes = texts.word_hashes(hashed, starts, ends)
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        begin, size, pool = self.starts[slots], self.sizes[slots], self.pool
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missing):
            _, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[first]
            ids, sizes = self._encoded([data[i:j].tobytes().decode() for i, j in zip(starts[at].tolist(), ends[at].tolist())])
            own = np.cumsum(sizes) - sizes
            if self.used + len(ids) > _POOL:
                self.hashes[:], self.used = 0, 1
            if self.used + len(ids) <= _POOL:
                base = self.used
                self.pool[base : base + len(ids)] = ids
                self.used += len(ids)
                self.hashes[slots[at]], self.starts[slots[at]], self.sizes[slots[at]] = hashes[at], base + own, sizes
                pool = self.pool
                if base == 1:  # the table was emptied: what it gave before is gone
                    return self.encode(data, offsets)
            else:
                pool, base = np.append(self.pool, ids), _POOL
            begin[missing], size[missing] = (base + own)[back], sizes[back]
        begin, size = np.insert(begin, bounds[1:], 0), np.insert(size, bounds[1:], 1).astype(np.int64)
        past = np.cumsum(size)
        ids = pool[np.repeat(begin - (past - size), size) + np.arange(past[-1])]
        ends = past[bounds[1:] + np.arange(1, len(bounds)) - 1]
        return ids, np.diff(ends, prepend=0)


_tokenizers: dict[tuple[str, int], CachedTokenizer] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, each followed by end_id, and write them in ascending order of id.

    A null text counts as empty and has the end id alone; null ids come first.
    Repeated rows are written as often as they occur.  Other columns are not
    read.  tokenizer_path must be readable on every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, number = TaskContext.get().partitionId(), 0, 0
        if (tokenizer_path, end_id) not in _tokenizers:
            _tokenizers[tokenizer_path, end_id] = CachedTokenizer(tokenizer_path, end_id)
        tokenizer = _tokenizers[tokenizer_path, end_id]
        names, lengths, held, n_held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            of = pa.chunked_array(names).combine_chunks()
            return pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "segment": pa.array([number], pa.int32()),
                    "start": pa.array([start], pa.int64()),
                    "n_ids": pa.array([n_held], pa.int64()),
                    "documents": pa.ListArray.from_arrays(pa.array([0, len(of)], pa.int32()), of),
                    "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                    "ids": pa.array([pack_ids(np.concatenate(held))], pa.binary()),
                }
            )

        for batch in batches:
            for rows, data, offsets in texts.text_slices(batch, "text"):
                ids, sizes = tokenizer.encode(data, offsets)
                names.append(rows.column("id"))
                lengths.append(sizes)
                held.append(ids)
                n_held += len(ids)
                if n_held >= SEGMENT_IDS:
                    yield segment()
                    start, number = start + n_held, number + 1
                    names, lengths, held, n_held = [], [], [], 0
        if names:
            yield segment()

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(encode, f"shard int, segment int, start long, n_ids long, documents array<{kind}>, lengths array<long>, ids binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) per document, from the files alone; start counts all ids before it."""
    segments = spark.read.parquet(path)
    kind = segments.schema["documents"].dataType.elementType.simpleString()
    totals = segments.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = unpack_ids(batch.column("ids")[i].as_py()).astype("<u4", copy=False)
                sizes = np.asarray(batch.column("lengths")[i].values)
                ends = np.cumsum(sizes)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                first = batch.column("before")[i].as_py() + batch.column("start")[i].as_py()
                yield pa.record_batch({"id": batch.column("documents")[i].values, "start": first + ends - sizes, "n_tokens": sizes, "ids_crc32": pa.array(checks, pa.int64())})

    found = segments.join(F.broadcast(before), "shard").select("before", "start", "documents", "lengths", "ids")  # a row per file
    return found.mapInArrow(decode, f"id {kind}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)


def token_file_index(docs: DataFrame, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id") -> DataFrame:
    """Write docs to new token files in the shared folder and describe each document from them."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_path, end_id, id_col)
    return read_token_files(docs.sparkSession, path, id_col)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids; the tokenizer defaults to the word-level file in TOKENIZER_DIR."""
    return token_file_index(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_path or word_tokenizer_path())


def word_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
