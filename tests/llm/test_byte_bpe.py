"""Byte-level encoding in chunks equals encoding whole texts, and decodes to the same bytes."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from lotwise.llm import byte_bpe

# made up for the test: contractions, white space of several kinds and characters of one to four bytes
PARTS = ["a", "re", "'s", "'re", "'", " ", "  ", "\n", "\t", "é", "1", "22", ".", "!!", "\x1c", "漢", "😀", "word", "It's", " the"]


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("set TOKENIZER_DIR to the folder with tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def texts():
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.choice([0, 1, 5, 50, 400])))) for i in range(150)]
    one_run = "b c" * 30 + "x" * 300 + " d e f'll" * 30
    return [*rows, (None, None), (5, ""), (6, "a" * 500), (7, one_run), (7, one_run), (None, one_run)]


@pytest.mark.parametrize("chunk, overlap", [(40, 10), (7, 5), (10 ** 6, 5)])
def test_ids_equal_whole_encoding(spark, ranks, chunk, overlap):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts()], "doc_id long, text string, ids string")
    encoding = byte_bpe.worker_encoding(ranks, byte_bpe.SPLIT_PATTERN)
    want = Counter((i, np.array(encoding.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in texts())
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk=chunk, overlap=overlap), ranks).collect()
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == want


def test_long_texts_are_cut(spark, ranks):
    long = spark.createDataFrame([("k", "some words, in a row. " * 50), ("one", "x" * 900)], "key string, text string")
    cuts = {r.key: r.cuts for r in byte_bpe._cuts(long, byte_bpe.SPLIT_PATTERN, 100, 30).collect()}
    assert len(cuts["k"]) == 10 and cuts["one"] == []


def test_empty_table(spark, ranks):
    got = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame([], "doc_id long, text string"), ranks), ranks)
    assert got.columns == ["doc_id", "ids", "decoded"] and got.count() == 0
