"""A quality score for texts: a linear classifier on n-grams scaled by naive Bayes.

Each text is the set of its n-grams: characters within the text, and marks for
words that repeat one shortly before.  Every n-gram is scaled by the log ratio
of its frequency in good and in poor texts, and a linear model with hinge loss
is fitted to the scaled sets by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import texts

#: n-grams are hashed to 2**FEATURE_BITS features.
FEATURE_BITS = 16
#: Labelled texts of each class that the model is fitted to.
MOST_PER_CLASS = 2500
#: Lengths of character n-grams, in bytes.
GRAMS = (1, 2, 3)
_STEP = np.uint32(0x9E3779B1)


def ngram_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct hashed n-grams of each text, in ascending order."""
    shift = np.uint32(32 - FEATURE_BITS)
    value = np.zeros(len(data), np.uint32)
    grams = []
    for n in range(1, max(GRAMS) + 1):
        value = value[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :] + np.uint32(1)
        if n in GRAMS:
            mixed = value * _STEP
            grams.append((n, ((mixed ^ mixed >> np.uint32(15)) * _STEP >> shift).astype(np.int32)))
    starts, ends, bounds = texts.word_spans(data, offsets)
    words = texts.word_hashes(data, starts, ends)
    repeats = [words[back:] == words[:-back] for back in (1, 2, 3)]
    present = np.zeros(1 << FEATURE_BITS, bool)
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for n, g in grams:
            present[g[start : max(start, end - n + 1)]] = True
        first, last = int(bounds[i]), int(bounds[i + 1])
        for k, same in enumerate(repeats):
            if last - first > k + 1 and np.count_nonzero(same[first : last - k - 1]) * 4 > last - first:
                present[k] = True
        own = np.flatnonzero(present)
        present[own] = False
        yield own


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # of each feature, its naive Bayes scale included
    scales: np.ndarray  # naive Bayes log ratios
    bias: float
    slope: float

    def score(self, features: np.ndarray) -> float:
        """From 0 (poor) to 1 (good)."""
        length = np.sqrt(np.square(self.scales[features]).sum()) or 1.0
        margin = self.bias + self.weights[features].sum() / length
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin, -30, 30))))


def fit_hinge(sets: list[np.ndarray], signs: np.ndarray, scales: np.ndarray, cost: np.ndarray, epochs: int = 30, tolerance: float = 1e-3) -> tuple[np.ndarray, float]:
    """(w, bias) that minimise |w|**2 / 2 + sum(cost * squared hinge loss) over unit-length scaled sets, by dual coordinate descent."""
    values = [scales[s] for s in sets]
    values = [v / (np.sqrt(v @ v) or 1.0) for v in values]
    own = np.array([v @ v + 1.0 for v in values]) + 0.5 / cost
    alpha, w, bias = np.zeros(len(sets)), np.zeros(len(scales)), 0.0
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        largest = 0.0
        for i in rng.permutation(len(sets)):
            s, v, y = sets[i], values[i], signs[i]
            slope = y * (w[s] @ v + bias) - 1 + alpha[i] * 0.5 / cost[i]
            new = max(alpha[i] - slope / own[i], 0.0)
            if change := (new - alpha[i]) * y:
                w[s] += change * v
                bias += change
                alpha[i] = new
                largest = max(largest, abs(change) * own[i])
        if largest < tolerance:
            break
    return w, bias


def fit_quality(sets: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit to labelled n-gram sets; with one class only, every text scores as that class."""
    size = 1 << FEATURE_BITS
    counts = [np.ones(size), np.ones(size)]
    for s, y in zip(sets, good):
        counts[int(y)][s] += 1
    scales = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    share = float(good.mean()) if len(good) else 1.0
    if share in (0.0, 1.0):
        return QualityModel(np.zeros(size), scales, 1.0 if share else -1.0, 3.0)
    cost = np.where(good, 0.5 / share, 0.5 / (1 - share))
    w, bias = fit_hinge(sets, np.where(good, 1.0, -1.0), scales, cost)
    return QualityModel(w * scales, scales, bias, 3.0)


def train_quality(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "quality", most_per_class: int = MOST_PER_CLASS) -> QualityModel:
    """Fit to the documents that labels names (label 1 good, 0 poor; others are left out).

    At most most_per_class ids of each class are used, those that hash lowest.
    The sample is therefore small enough to be sent to the documents, whose
    texts are not shuffled, and the driver gets a bounded number of n-gram
    sets of at most 2**FEATURE_BITS each.
    """
    rows = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    rows = rows.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi").withColumn("place", F.xxhash64("id"))
    lowest = [rows.where(F.col("label") == label).orderBy("place", "id").limit(most_per_class) for label in (0, 1)]
    sample = lowest[0].unionByName(lowest[1]).select("id", "label").distinct()
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in texts.text_slices(batch, "text"):
                yield pa.record_batch({"label": part.column("label"), "features": pa.array([s.astype(np.int32) for s in ngram_sets(data, offsets)], pa.list_(pa.int32()))})

    table = chosen.mapInArrow(features, "label int, features array<int>").toArrow()
    sets = [np.asarray(s.values) for s in table.column("features")]
    return fit_quality(sets, table.column("label").to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns keep, then score (0 to 1) and predicted (1 if score >= 0.5, else 0), for every row.

    The whole text is scored.  A null or empty text gets the score of a text
    without n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for rows, data, offsets in texts.text_slices(batch, "__text"):
                scores = np.array([own.score(s) for s in ngram_sets(data, offsets)])
                yield pa.record_batch([*rows.columns[:-1], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=[*keep, "score", "predicted"])

    given = docs.select(*keep, F.col(text_col).alias("__text"))
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return given.mapInArrow(score, f"{kinds}, score double, predicted int")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of docs that score at least 0.5, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for rows, data, offsets in texts.text_slices(batch, text_col):
                yield rows.filter(pa.array([own.score(s) >= 0.5 for s in ngram_sets(data, offsets)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out_third(id_col: str = "doc_id"):
    """True for the third of the ids that training leaves out; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", held_out_third())
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    model = train_quality(docs.where("not held_out"), labels)
    return score_quality(docs, model, keep=("doc_id", "held_out"))
