"""Licence notices in texts, found by compressing blocks with each licence as a dictionary.

A block around words that every notice has is compressed once plainly and once
with each template as a raw dictionary.  The template that saves most bytes is
the first choice for the block.  It wins the words where it stands if these
differ from it little enough, which an exact alignment tells; the next ones can
only win other words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.license_texts import TELLING, TEMPLATES

#: What every notice has somewhere.
MARKER = r"(?i)licen[cs]|permission|redistribut|copyright|under (the )?cc"
#: Differing words allowed for each hundred words of a template.
DIFFERENCE_PERCENT = 10
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


_PLAIN = zstandard.ZstdCompressor()


@cache
def _compressors() -> list[tuple[str, list[str], zstandard.ZstdCompressor]]:
    raw = zstandard.DICT_TYPE_RAWCONTENT
    return [(name, _words(text), zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=raw))) for name, text in TEMPLATES]


def _weight(word: str) -> int:
    """What a missing or added word counts; one that tells licences apart counts too much for any notice."""
    return 1000 if word in TELLING or re.search(r"\d", word) else 1


def wording_differences(template: list[str], passage: list[str]) -> list[str]:
    """The fewest words missing (-word) and added (+word) that turn template into passage."""
    least = [[0] * (len(passage) + 1) for _ in range(len(template) + 1)]
    missing, added = [*map(_weight, template)], [*map(_weight, passage)]
    for i in range(len(template), -1, -1):
        for j in range(len(passage), -1, -1):
            if i < len(template) and j < len(passage) and template[i] == passage[j]:
                least[i][j] = least[i + 1][j + 1]
            elif i < len(template) or j < len(passage):
                least[i][j] = min(([least[i + 1][j] + missing[i]] if i < len(template) else []) + ([least[i][j + 1] + added[j]] if j < len(passage) else []))
    out, i, j = [], 0, 0
    while i < len(template) or j < len(passage):
        if i < len(template) and j < len(passage) and template[i] == passage[j]:
            i, j = i + 1, j + 1
        elif i < len(template) and least[i][j] == least[i + 1][j] + missing[i]:
            out.append(f"-{template[i]}")
            i += 1
        else:
            out.append(f"+{passage[j]}")
            j += 1
    return out


def alignments(template: list[str], words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(differences, start, end) of the best passage for each end with few enough differences."""
    most = DIFFERENCE_PERCENT * len(template) // 100
    there = set(words.tolist())
    if sum(_weight(w) for w in template if w not in there) > most:
        return (np.empty(0, np.int64),) * 3
    unit = len(words) + 1  # one difference; what a value lacks to a multiple of it is the start
    added = np.append(0, np.cumsum(weights)) * unit
    best = -np.arange(unit)
    for word in template:
        longer = best + _weight(word) * unit
        longer[1:] = np.minimum(longer[1:], np.where(words == word, best[:-1], longer[1:]))
        best = np.minimum.accumulate(longer - added) + added
    differences = -(-best // unit)
    end = np.flatnonzero(differences <= most)
    return differences[end], differences[end] * unit - best[end], end


def _marked_parts(text: str) -> Iterator[tuple[int, int]]:
    """Parts of text that hold all notices with a marker; they do not overlap."""
    reach = 2 * max(len(t) for _, t in TEMPLATES)
    first = last = None
    for marker in re.finditer(MARKER, text):
        if last is not None and marker.start() - reach > last:
            yield first, last
            first = None
        first = max(marker.start() - reach, 0) if first is None else first
        last = marker.end() + reach
    if last is not None:
        yield first, last


def ranked(block: str) -> list[tuple[int, int]]:
    """(bytes saved, template) for every template, the one that helps most to compress block first.

    A short notice may save nothing in a long block, so none is left out here.
    """
    data = block.lower().encode()
    plain = len(_PLAIN.compress(data))
    saved = [(plain - len(compressor.compress(data)), i) for i, (_, _, compressor) in enumerate(_compressors())]
    return sorted(saved, key=lambda s: (-s[0], s[1]))


def find_notices(text: str) -> Iterator[tuple[str, int, int, int, list[str]]]:
    """(licence, start, end, bytes saved, differences) of each notice that overlaps no better one; places are characters.

    Of two notices the better one's template saves more bytes of their block,
    then has fewer differences.
    """
    step = 2 * max(len(template) for _, template, _ in _compressors())
    for first, last in _marked_parts(text):
        spans = [m.span() for m in _WORD.finditer(text, first, last)]
        words = [text[i:j].lower() for i, j in spans]
        array, weights = np.array(words, object), np.array([*map(_weight, words)], np.int64)
        found = []
        for begin in range(0, max(len(words) - step, 1), step):  # blocks overlap by half, so one holds each notice whole
            block = slice(begin, begin + 2 * step)
            if not spans[block]:
                continue
            for saved, i in ranked(text[spans[block][0][0] : spans[block][-1][1]]):
                places = alignments(_compressors()[i][1], array[block], weights[block])
                found += [(-saved, n, begin + start, begin + end, i) for n, start, end in zip(*(x.tolist() for x in places))]
        taken, notices = np.zeros(len(words), bool), []
        for _, _, start, end, i in sorted(found):
            if not taken[start:end].any():
                taken[start:end] = True
                notices.append((start, end, i))
        for start, end, i in sorted(notices):
            name, template, compressor = _compressors()[i]
            place = spans[start][0], spans[end - 1][1]
            passage = text[slice(*place)].lower().encode()
            yield name, *place, len(_PLAIN.compress(passage)) - len(compressor.compress(passage)), wording_differences(template, words[start:end])


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, start, end, saved_bytes, differences) of every notice in every text.

    A notice may differ from its template in a few words, never in a number or
    another word that tells licences apart.  Null and empty texts have none,
    repeated rows have theirs each time, long texts are searched whole, and
    other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, license string, start long, end long, saved_bytes int, differences array<string>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = batch.filter(pc.match_substring_regex(batch.column("text"), MARKER).fill_null(False))
            for row in range(marked.num_rows):
                if found := list(find_notices(marked.column("text")[row].as_py())):
                    names, starts, ends, saved, differences = map(list, zip(*found))
                    ids = marked.column("id").take(pa.array([row] * len(found)))
                    yield pa.record_batch({"id": ids, "license": names, "start": starts, "end": ends, "saved_bytes": pa.array(saved, pa.int32()), "differences": pa.array(differences, pa.list_(pa.string()))})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
