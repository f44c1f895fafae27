"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text where it lies and adds the
counts up in Spark.  The log-probability matrix has a fixed number of rows and
a column per language, so it can be sent to every task, which then scores a
batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import texts
from starledger.llm.quality import held_out_third

#: n-grams of 1 to LONGEST characters are hashed to 2**BUCKET_BITS buckets.
LONGEST = 3
BUCKET_BITS = 16
NO_BUCKET = 1 << BUCKET_BITS
#: The answer for a text without letters.
UNDETERMINED = "und"
#: n-grams that a task gathers before it counts them.
_HELD = 1 << 21


def _lowered(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
    at = batch.schema.get_field_index(column)
    return batch.set_column(at, column, pc.utf8_lower(batch.column(at)))


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """(buckets of the n-grams that start at each character, for each length; character offsets of the texts)."""
    edges = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    value, out = np.zeros(len(codes), np.uint32), []
    for n in range(1, LONGEST + 1):
        value = value * np.uint32(0x01000193) + np.append(codes[n - 1 :], np.zeros(min(n - 1, len(codes)), np.uint32)) + np.uint32(n)
        mixed = (value ^ value >> np.uint32(15)) * np.uint32(0x85EBCA6B)
        own = (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
        for back in range(1, n):  # n-grams that would reach into the next text
            past = edges[1:] - back
            own[past[past >= 0]] = NO_BUCKET
        out.append(own)
    return out, edges


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probability of each bucket by language, less the mean over languages; a last row of zeros
    priors: np.ndarray

    def posteriors(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language (columns) for each text (rows)."""
        grams, edges = _buckets(data, offsets)
        sums = np.tile(self.priors, (len(offsets) - 1, 1))
        filled = np.flatnonzero(edges[1:] > edges[:-1])
        if len(data) > texts.SLICE_BYTES:  # one long text: its n-grams are counted first, so no row per character is held
            sums += sum(np.bincount(own, minlength=len(self.weights)) for own in grams) @ self.weights
        elif len(filled):
            scores = self.weights[grams[0]]
            for own in grams[1:]:
                scores += self.weights[own]
            sums[filled] += np.add.reduceat(scores, edges[filled], axis=0)
        sums = np.exp(sums - sums.max(axis=1, keepdims=True))
        return sums / sums.sum(axis=1, keepdims=True)


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language.

    The driver gets one count per language and bucket, at most 2**BUCKET_BITS
    for each language.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        n_texts: dict[str, int] = {}
        n_held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, own in held.items():
                n = np.bincount(np.concatenate(own), minlength=NO_BUCKET + 1)
                n[NO_BUCKET] = n_texts.pop(lang)
                at = np.flatnonzero(n)
                yield pa.record_batch({"lang": pa.array([lang] * len(at)), "bucket": at.astype(np.int32), "n": n[at]})
            held.clear()

        for batch in batches:
            for part, data, offsets in texts.text_slices(_lowered(batch, "text"), "text"):
                grams, edges = _buckets(data, offsets)
                for i, lang in enumerate(part.column("lang").to_pylist()):
                    held.setdefault(lang, []).extend(g[edges[i] : edges[i + 1]] for g in grams)
                    n_texts[lang] = n_texts.get(lang, 0) + 1
                n_held += LONGEST * int(edges[-1])
                if n_held > _HELD:
                    yield from counted()
                    n_held = 0
        yield from counted()

    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts.column("lang").to_pylist()))
    matrix = np.zeros((NO_BUCKET + 1, len(languages)))
    column = np.searchsorted(np.array(languages, dtype=object), np.array(counts.column("lang").to_pylist(), dtype=object)) if languages else []
    matrix[counts.column("bucket").to_numpy(), column] = counts.column("n").to_numpy()
    n_texts, matrix = matrix[NO_BUCKET].copy(), matrix + 0.5
    weights = np.log(matrix[:NO_BUCKET] / matrix[:NO_BUCKET].sum(axis=0))
    weights = np.vstack([weights - weights.mean(axis=1, keepdims=True), np.zeros((1, len(languages)))]) if languages else matrix
    return LanguageModel(languages, weights, np.log(n_texts / max(n_texts.sum(), 1)))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns keep, then lang_pred and its probability score, for every row.

    Kept columns that have one of these two names are left out.  The whole text counts.  A null text or one without a letter is `und` with
    score 0, as is every text when the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = tuple(c for c in keep if c not in ("lang_pred", "score"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for rows, data, offsets in texts.text_slices(_lowered(batch, "__text"), "__text"):
                letters = pc.match_substring_regex(rows.column("__text"), r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                best, score = np.full(rows.num_rows, len(own.languages)), np.zeros(rows.num_rows)
                if own.languages:
                    chances = own.posteriors(data, offsets)
                    best, score = np.where(letters, chances.argmax(axis=1), best), np.where(letters, chances.max(axis=1), 0.0)
                yield pa.record_batch([*rows.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)], names=[*keep, "lang_pred", "score"])

    given = docs.select(*keep, F.col(text_col).alias("__text"))
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return given.mapInArrow(identify, f"{kinds}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", held_out_third())
    model = train_languages(docs.where("not held_out"))
    return identify_languages(docs, model, keep=("doc_id", "held_out"))
