"""Nearest neighbours by inner product with cross-polytope hashing.

A vector is scaled into the unit ball of its norm band and lifted onto the
sphere by one more coordinate, which turns the largest inner product into the
smallest angle.  Fast pseudo-rotations (sign flips and Hadamard transforms)
then send it to the nearest signed axis, one per table.  A query looks into
the buckets of its several nearest axes, and what it meets is ranked exactly.
Equal vectors are hashed and compared once.  A query that meets too few others
that way is compared with all vectors, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.storage import saved

TABLES = 10
#: Axes of each table that a query looks into, as a share of all.
PROBED = 0.12
#: Vectors, and queries, of a bucket that are compared in one piece.
PIECE = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Hadamard transform of each row; the length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def rotations(x: np.ndarray, tables: int) -> Iterator[np.ndarray]:
    """x under the pseudo-rotation of each table, padded with zeros to a power of two."""
    size = 1 << (x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for table in range(tables):
        signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
        y = x
        for flips in signs:
            y = hadamard(y * flips)
        yield y


def axes(x: np.ndarray, tables: int, n: int) -> np.ndarray:
    """The n nearest signed axes of each row in each table, numbered over all tables."""
    out = []
    for table, y in enumerate(rotations(x, tables)):
        both = np.concatenate([y, -y], axis=1)
        nearest = np.argpartition(-both, n - 1, axis=1)[:, :n] if n < both.shape[1] else np.tile(np.arange(n), (len(x), 1))
        out.append(nearest + table * both.shape[1])
    return np.concatenate(out, axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten()).reshape(len(flat), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", tables: int = TABLES, probed: float = PROBED) -> DataFrame:
    """(query_id, rank, id, score): for each query row the k rows found with the largest inner product.

    queries holds rows of vectors, which are never their own neighbour.  The
    score is exact, in double precision; ties go to the smaller id.  Vectors
    that are null, empty, zero or hold a null or non-finite number take no
    part, and vectors of different lengths never meet.  Every query gets k rows,
    or all candidates where there are fewer.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0))
        df = df.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
        df = df.where((F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
        return df.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).where("norm > 0 and norm < double('infinity')")

    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    firsts = usable(vectors).withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = saved(firsts.groupBy("v", "norm").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumns({"node": F.col("ids")[0], "size": F.size("v"), "band": F.round(F.log2("norm")).cast("int")}), "distinct-vectors")
    asked = saved(usable(queries).join(distinct.select("v", "node"), "v").select(F.col("id").alias("query_id"), "node"), "queries")
    bands = {(r.size, r.band): r.top for r in distinct.groupBy("size", "band").agg(F.max("norm").alias("top")).collect()}  # a few per length

    def hashed(as_query: bool):
        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, own_bands = batch.column("size").to_numpy(), batch.column("band").to_numpy()
                for size, band in bands:
                    rows = np.flatnonzero((sizes == size) & (as_query | (own_bands == band)))
                    for part in np.array_split(rows, -(-len(rows) // 1024) or 1):
                        if not len(part):
                            continue
                        own = batch.take(pa.array(part))
                        v, norm = _matrix(own.column("v")), own.column("norm").to_numpy()[:, None]
                        inner = v / norm if as_query else v / bands[size, band]
                        last = np.zeros_like(norm) if as_query else np.sqrt(np.maximum(1 - np.square(inner).sum(axis=1, keepdims=True), 0))
                        lifted = np.hstack([inner, last])
                        n_axes = 2 << (lifted.shape[1] - 1).bit_length()
                        places = axes(lifted, tables, max(1, round(probed * n_axes)) if as_query else 1)
                        buckets = [f"{size}/{band}/{p}" for p in places.ravel().tolist()]
                        yield pa.record_batch({"bucket": buckets, "node": own.column("node").take(pa.array(np.repeat(np.arange(len(part)), places.shape[1]))), "v": own.column("v").take(pa.array(np.repeat(np.arange(len(part)), places.shape[1])))})

        return spread

    def rank(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return pa.table({"node": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        order = np.argsort(there.column("node").to_numpy(), kind="stable")
        nodes, others = asked.column("node").to_numpy(), there.column("node").to_numpy()[order]
        scores = _matrix(asked.column("v")) @ _matrix(there.column("v"))[order].T
        n = min(k + 1, len(others))
        least = -np.partition(-scores, n - 1, axis=1)[:, n - 1 : n]
        row, at = np.nonzero(scores >= least)  # ties included
        place = np.lexsort((at, -scores[row, at], row))
        row, at = row[place], at[place]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < n
        return pa.table({"node": nodes[row[keep]], "other": others[at[keep]], "score": scores[row[keep], at[keep]]})

    def compared(stored: DataFrame, probes: DataFrame) -> DataFrame:
        """(node, other, score): the best k + 1 of the stored vectors that each probing one meets in its buckets."""

        def pieces(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PIECE).cast("int").alias(name))

        counts = saved(pieces(stored.drop("v"), "stored_pieces").join(pieces(probes.drop("v"), "query_pieces"), "bucket"), "buckets")  # a row per bucket: axes of all tables and bands
        counts = F.broadcast(counts)
        own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        keys = ["bucket", "q", "s"]
        left = probes.join(counts, "bucket").withColumn("q", own("query_pieces")).withColumn("s", every("stored_pieces")).select(*keys, "node", "v")
        right = stored.join(counts, "bucket").withColumn("s", own("stored_pieces")).withColumn("q", every("query_pieces")).select(*keys, "node", "v")
        met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(rank, "node long, other long, score double")
        met = met.groupBy("node", "other").agg(F.max("score").alias("score"))
        nearest = Window.partitionBy("node").orderBy(F.desc("score"), "other")
        return met.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k + 1).drop("rank")

    ids = distinct.select(F.col("node").alias("other"), F.explode("ids").alias("id"))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def ranked(met: DataFrame) -> DataFrame:
        found = asked.join(met, "node").join(ids, "other").where("id <> query_id").withColumn("rank", F.row_number().over(by_query))
        return found.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

    schema = "bucket string, node long, v array<double>"
    columns = ["node", "v", "norm", "size", "band"]
    stored = distinct.select(columns).mapInArrow(hashed(False), schema)
    probes = distinct.join(asked.select("node").distinct(), "node", "left_semi").select(columns).mapInArrow(hashed(True), schema)
    found = saved(ranked(compared(stored, probes)), "neighbours-met")

    due = distinct.groupBy("size").agg(F.least(F.sum(F.size("ids")) - 1, F.lit(k)).alias("due"))
    n_found = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"))
    short = asked.join(distinct.select("node", "v", "size"), "node").join(due, "size").join(n_found, "query_id", "left").where(F.coalesce("n", F.lit(0)) < F.col("due"))
    short = saved(short.select("query_id", "node", "v", "size"), "short-queries")
    if short.isEmpty():
        return found
    whole = F.col("size").cast("string").alias("bucket")
    everything = distinct.join(short.select("size").distinct(), "size", "left_semi").select(whole, "node", "v")
    exact = compared(everything, short.dropDuplicates(["node"]).select(whole, "node", "v"))
    again = ranked(exact).join(short.select("query_id"), "query_id", "left_semi")
    return found.join(short.select("query_id"), "query_id", "left_anti").unionByName(again)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
