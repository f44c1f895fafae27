"""Groups of documents whose sets of word shingles are nearly equal.

The join is exact.  Documents with equal sets are one node from the start.
Sets that reach the similarity differ in at most d elements, so if all
possible elements are dealt into more than d classes, the two sets agree in
some whole class, and in several if there are a few classes more.  Each node
therefore sends one hash per class.  Nodes that share too few with others to
have a partner are dropped, which common passages alone do not prevent; the
rest form candidate groups by shared hashes.  Within the groups, T-occurrence search finds the true links, in
blocks of bounded size.  A group larger than a block is first compared with a
few of its own members; what that leaves apart is compared with the whole
group, block by block, so no link is lost and a mass of near copies costs one
pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm import texts
from starledger.llm.bitmaps import bit_map, is_set
from starledger.llm.components import components
from starledger.llm.overlap import InvertedLists, partners
from starledger.llm.storage import dealt, discard, saved

#: Nodes of a block in which all are compared with all.
BLOCK_NODES = 256
#: Members with which a larger group is compared first.
PIVOTS = 64
#: Shingles of the documents whose class hashes are compared at a time; there are fewer hashes than shingles.
BUCKET_SHINGLES = 1 << 22
#: Shingles, or rows of a few numbers, that a task sorts at a time, however large the corpus and few the shuffle partitions.
TASK_SHINGLES = 1 << 22
_SEEN = 1 << 20
#: Class hashes that a task gathers before it sends them.
_HELD_KEYS = 1 << 20
#: Bits of the map that tells which documents' sets are needed again.
_CHOSEN_BITS = 24
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct runs of words of each text, A-Z lower-cased.

    A text with fewer words is one shingle of all its words; one without words has none.
    """
    starts, ends, bounds = texts.word_spans(data, offsets)
    hashes = texts.word_hashes(texts.LOWER[data], starts, ends)
    runs, text = texts.run_starts(bounds, words)
    shingles = texts.span_hashes(hashes, runs, runs + words, "words")
    edges = np.searchsorted(text, np.arange(len(offsets)))
    for i in range(len(offsets) - 1):
        own = shingles[edges[i] : edges[i + 1]]
        if not len(own) and bounds[i + 1] > bounds[i]:
            own = texts.span_hashes(hashes, bounds[i : i + 1], bounds[i + 1 : i + 2], "check")
        own = np.sort(own)
        yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def set_hash(own: np.ndarray) -> int:
    return int(texts.mix(np.array([np.add.reduce(texts.mix(own ^ _STEPS[0]))], np.uint64) + np.uint64(len(own)))[0].view(np.int64))


class SizeBands:
    """Ranges of set sizes such that linked sets lie in one range or in neighbours, and the classes of each."""

    def __init__(self, percent: int):
        self.percent, self._tops, self._classes = percent, [0], [(0, 0)]

    def classes(self, band: int) -> tuple[int, int]:
        """(classes, spare): sets that link agree in more than spare of the classes."""
        while len(self._tops) <= band:
            self._tops.append(100 * (self._tops[-1] + 1) // self.percent)
            most = (100 - self.percent) * 2 * self._tops[-1] // (100 + self.percent)
            spare = 2 + most // 6 if most else 0
            self._classes.append((most + 1 + spare, spare))
        return self._classes[band]

    def of(self, size: int) -> int:
        while self._tops[-1] < size:
            self.classes(len(self._tops))
        return int(np.searchsorted(self._tops, size))

    def keys(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash, tag) of each class that is not empty, for the set's own band and the next.

        A tag is the band times 2**16 and the number of such classes, 2**16 - 1
        at most, that the set must share with others to have a partner there.
        """
        keys, tags = [], []
        for band in range(self.of(len(own)), self.of(len(own)) + 2):
            n, spare = self.classes(band)
            place = (own >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            code = np.array([band], np.uint64) * _STEPS[2]
            keys.append(texts.mix(np.add.reduceat(texts.mix(own ^ _STEPS[1]), first) + place[first] * _STEPS[1] + code))
            needed = spare + 1 - (n - len(first))
            if needed < 1:  # so many empty classes could be all that two sets agree in
                keys.append(texts.mix(code + _STEPS[1]))
            tags.append(np.full(len(first) + (needed < 1), (band << 16) + min(max(needed, 1), 0xFFFF), np.int32))
        return np.concatenate(keys).view(np.int64), np.concatenate(tags)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(text_col).alias("text"))


def _document_nodes(docs: DataFrame, words: int) -> DataFrame:
    """(id, row_key, n, node) per document; equal sets have equal nodes, an empty set has none."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in texts.text_slices(batch, "text"):
                sets = [(len(s), set_hash(s) if len(s) else None) for s in shingle_sets(data, offsets, words)]
                yield pa.record_batch({"id": rows.column("id"), "row_key": rows.column("row_key"), "n": pa.array([n for n, _ in sets], pa.int64()), "node": pa.array([h for _, h in sets], pa.int64())})

    return docs.mapInArrow(measure, f"id {docs.schema['id'].dataType.simpleString()}, row_key long, n long, node long")


def _packed(keys: np.ndarray, nodes: np.ndarray, tags: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket of keys, with all that falls into it as arrays."""
    bucket = (keys.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    own, first = np.unique(bucket[order], return_index=True)
    bounds = pa.array(np.append(first, len(order)), pa.int32())
    columns = {name: pa.ListArray.from_arrays(bounds, pa.array(values[order])) for name, values in (("keys", keys), ("nodes", nodes), ("tags", tags))}
    return pa.record_batch({"bucket": pa.array(own)} | columns)


def _of_several_nodes(bucket: pa.Table) -> pa.Table:
    """(key, node, tag) of the keys that more than one node of a bucket has."""
    keys, nodes, tags = (pc.list_flatten(bucket.column(name)).to_numpy() for name in ("keys", "nodes", "tags"))
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    several = np.minimum.reduceat(nodes, first) != np.maximum.reduceat(nodes, first)
    kept = np.repeat(several, np.diff(np.append(first, len(keys))))
    return pa.table({"key": keys[kept], "node": nodes[kept], "tag": tags[order[kept]]})


def _candidate_groups(docs: DataFrame, shingles: int, words: int, percent: int) -> DataFrame:
    """(node, component) of nodes that agree with others in as many classes as a link needs.

    shingles is their number in all documents.  Most classes are of one node
    alone, so their hashes travel as arrays and not as rows of their own, which
    would take several times the memory of executors.
    """
    buckets = shingles // BUCKET_SHINGLES + 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = SizeBands(percent), set()
        keys, tags, nodes, held = [], [], [], 0
        for batch in batches:
            for _, data, offsets in texts.text_slices(batch, "text"):
                for own in shingle_sets(data, offsets, words):
                    if len(own) and (node := set_hash(own)) not in seen:
                        seen.add(node)
                        key, tag = bands.keys(own)
                        keys.append(key)
                        tags.append(tag)
                        nodes.append(np.full(len(key), node, np.int64))
                        held += len(key)
                if len(seen) > _SEEN:
                    seen.clear()
                if held > _HELD_KEYS:
                    yield _packed(np.concatenate(keys), np.concatenate(nodes), np.concatenate(tags), buckets)
                    keys, tags, nodes, held = [], [], [], 0
        if held:
            yield _packed(np.concatenate(keys), np.concatenate(nodes), np.concatenate(tags), buckets)

    packed = docs.mapInArrow(spread, "bucket int, keys array<long>, nodes array<long>, tags array<int>")
    shared = saved(dealt(packed, buckets, "bucket").groupBy("bucket").applyInArrow(_of_several_nodes, "key long, node long, tag int"), "shared-classes")
    tasks = shared.count() // TASK_SHINGLES + 1
    able = dealt(shared, tasks, "node", "tag").groupBy("node", "tag").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.col("tag").bitwiseAND(0xFFFF)).select("node", "tag")
    least = F.min("node").over(Window.partitionBy("key"))
    rest = dealt(shared.join(able, ["node", "tag"], "left_semi"), tasks, "key").withColumn("least", least).where("node <> least")
    edges = saved(rest.select(F.col("node").alias("a"), F.col("least").alias("b")).distinct(), "candidate-edges")
    discard(shared)
    return components(edges)


def chosen_sets(docs: DataFrame, row_keys: DataFrame, words: int) -> DataFrame:
    """(row_key, shingles) of the rows named in row_keys and of a few more; texts are not shuffled."""
    chosen = bit_map(row_keys.select(F.pmod("row_key", F.lit(1 << _CHOSEN_BITS)).alias("cell")), _CHOSEN_BITS)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = chosen.value
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for rows, data, offsets in texts.text_slices(batch.filter(pa.array(is_set(flags, keys & (1 << _CHOSEN_BITS) - 1))), "text"):
                sets = [s.view(np.int64) for s in shingle_sets(data, offsets, words)]
                yield pa.record_batch({"row_key": rows.column("row_key"), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return docs.select("row_key", "text").mapInArrow(pick, "row_key long, shingles array<long>")


def _links(blocks: DataFrame, sets: DataFrame, size: float, percent: int) -> DataFrame:
    """(a, b): links that join the nodes of each block as far as its searched pairs allow.

    blocks has block, node, row_key, known (nodes with one value are linked
    already), and indexed and probing flags; sets has the shingles of each
    row_key, size of them on average.
    """

    def search(table: pa.Table) -> pa.Table:
        nodes, known = table.column("node").to_pylist(), table.column("known").to_pylist()
        indexed, probing = table.column("indexed").to_pylist(), table.column("probing").to_pylist()
        sets = [np.asarray(s.values) for s in table.column("shingles")]
        root: dict[int, int] = {}

        def find(k: int) -> int:
            while (up := root.get(k, k)) != k:
                root[k] = k = root.get(up, up)
            return k

        members = [i for i, own in enumerate(indexed) if own]
        index = InvertedLists([sets[i] for i in members])
        found = []
        for i, own in enumerate(probing):
            if own:
                for j in partners(index, sets[i], percent, lambda j: find(known[members[j]]) == find(known[i])):
                    root[find(known[i])] = find(known[members[j]])
                    found.append((nodes[i], nodes[members[j]]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    tasks = int(blocks.count() * size) // TASK_SHINGLES + 1
    compared = dealt(dealt(blocks, tasks, "row_key").join(sets, "row_key"), tasks, "block")
    return compared.groupBy("block").applyInArrow(search, "a long, b long")


def true_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within candidate groups; members has node, component and row_key, sets the shingles of each row_key."""
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = saved(members.join(sizes, "component"), "group-members")
    small, large = members.where(F.col("size") <= BLOCK_NODES), members.where(F.col("size") > BLOCK_NODES)
    n_small, n_large = small.count(), large.count()
    size = sets.agg(F.avg(F.size("shingles"))).first()[0] or 0.0
    yes, no = F.lit(True), F.lit(False)
    columns = ["block", "node", "row_key", "known", "indexed", "probing"]

    together = F.pmod(F.xxhash64("component"), F.lit(n_small // BLOCK_NODES + 1))
    blocks = small.withColumns({"block": F.xxhash64(F.lit("all"), together), "known": F.col("node"), "indexed": yes, "probing": yes}).select(columns)
    if not n_large:
        return _links(blocks, sets, size, percent)

    chunks = F.ceil(F.col("size") / BLOCK_NODES).cast("int")
    every_chunk, own_chunk = F.explode(F.sequence(F.lit(0), chunks - 1)), F.pmod(F.xxhash64("node"), chunks).cast("int")
    by_hash = Window.partitionBy("component").orderBy(F.xxhash64("node", F.lit(1)), "node")
    pivots = large.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= PIVOTS).drop("rank")
    index = pivots.withColumn("chunk", every_chunk).withColumns({"indexed": yes, "probing": no})
    probes = large.withColumn("chunk", own_chunk).withColumns({"indexed": no, "probing": yes})
    compared = index.unionByName(probes).withColumns({"block": F.xxhash64(F.lit("pivots"), "component", "chunk"), "known": F.col("node")}).select(columns)
    first = saved(_links(blocks.unionByName(compared), sets, size, percent), "first-links")

    linked = components(first).select("node", F.col("component").alias("joined"))
    parts = saved(large.join(linked, "node", "left").withColumn("joined", F.coalesce("joined", "node")), "parts")
    counts = parts.groupBy("component", "joined").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("component").agg(F.max_by("joined", F.struct("n", "joined")).alias("main"), (F.sum("n") - F.max("n")).alias("apart")).where("apart > 0")
    if main.isEmpty():
        return first
    rest = parts.join(main, "component").withColumn("known", F.col("joined"))
    lanes = F.ceil(F.col("apart") / BLOCK_NODES).cast("int")
    index = rest.where("joined <> main").withColumns({"lane": F.pmod(F.xxhash64("node", F.lit(2)), lanes).cast("int"), "indexed": yes, "probing": no}).withColumn("chunk", every_chunk)
    probes = rest.withColumns({"chunk": own_chunk, "indexed": no, "probing": yes}).withColumn("lane", F.explode(F.sequence(F.lit(0), lanes - 1)))
    compared = index.unionByName(probes).withColumn("block", F.xxhash64(F.lit("rest"), "component", "chunk", "lane")).select(columns)
    return first.unionByName(_links(compared, sets, size, percent))


def _grouped(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(id, row_key, n, component) per document; component is the same for linked documents only, and null without words."""
    keyed = keyed_texts(docs, id_col, text_col)
    nodes = saved(_document_nodes(keyed, words), "document-nodes")
    shingles = nodes.agg(F.sum("n")).first()[0] or 0
    groups = saved(_candidate_groups(keyed, shingles, words, percent), "candidate-groups")
    samples = saved(nodes.join(groups, "node").groupBy("node", "component").agg(F.min("row_key").alias("row_key")), "samples")
    sets = saved(chosen_sets(keyed, samples, words), "shingle-sets")
    links = saved(true_links(samples, sets, percent), "links")
    discard(sets)
    linked = components(links)
    return nodes.join(linked, "node", "left").select("id", "row_key", "n", F.coalesce("component", "node").alias("component"))


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, row_key, n_shingles, component_id) per document.

    Two documents link when their sets of word shingles have a Jaccard
    similarity of at least percent; component_id is the smallest id reachable
    over links, the document's own included.  Documents without words link
    with nothing.  Identical rows link with each other.  row_key is a hash of
    id and text that tells apart rows which share an id; other columns are not
    read.  Sets are compared by 64-bit hashes of their shingles.
    """
    own = _grouped(docs, words, percent, id_col, text_col)
    least = own.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return own.join(least, "component", "left").select(F.col("id").alias(id_col), "row_key", F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without near copies: of each group the smallest id stays; documents without words all stay.

    Rows that repeat both id and text stay once.  Unlike texts stay even if
    they share an id or have none.
    """
    groups = _grouped(docs, words, percent, id_col, text_col)
    first = Window.partitionBy("component").orderBy(F.col("id").asc_nulls_last(), "row_key")
    kept = groups.where("n > 0").withColumn("place", F.row_number().over(first)).where("place = 1").select("row_key")
    kept = kept.unionByName(groups.where("n = 0").select("row_key")).distinct()
    names = docs.columns
    row_key = F.xxhash64(F.col(id_col), F.col(text_col))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), row_key.alias("row_key")).join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def four_word_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of distinct four-word shingles and its group at a similarity of 0.85."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_copy_groups(docs, 4, 85).select("doc_id", "n_shingles", "component_id")
