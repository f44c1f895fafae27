"""Round trips of packed ids, and token files against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starledger.llm import token_files
from starledger.llm.token_files import pack_ids, token_file_index, unpack_ids, word_tokenizer_path


@pytest.mark.parametrize("top", [1, 2, 300, 49408, 2**32])
@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
def test_packed_ids_come_back(top, n):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
    ids[::50] = top - 1
    ids[1::2] //= 1000
    assert (unpack_ids(pack_ids(ids)) == ids).all()


def made_up_rows(sentences):
    odd = ["It's WE'LL 'sample", "Über ÀÉ×÷ß naïve", "éä ́x", "<|endoftext|> a<|ENDOFTEXT|>b", "12,345.6 a1b2", "a b c\u0085d", "日本語 текст Σας", "İ İ", "", None, " \t\n", "x" * 5000, "’s don’t", "𝒳 👍🏽!"]
    rng = random.Random(2)
    rows = [(i, t) for i, t in enumerate(odd)] + [(100 + i, sentences("fr", rng.randrange(200), i).title()) for i in range(60)]
    return rows + [(105, "the same id"), (105, "the same id"), (None, "no id")]


def test_files_hold_what_the_tokenizer_gives(spark, sentences, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 500)
    rows = made_up_rows(sentences)
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    tokenizer = Tokenizer.from_file(word_tokenizer_path())
    want, at = [], 0
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    got = token_file_index(docs, word_tokenizer_path()).orderBy("start").collect()
    assert [tuple(r) for r in got] == want


def test_empty_table(spark):
    assert token_file_index(spark.createDataFrame([], "doc_id long, text string"), word_tokenizer_path()).collect() == []
