"""Byte-level BPE encoding of texts of any length, and decoding.

The ids equal those of encoding each text whole.  Long texts are cut into
overlapping chunks that tasks pre-tokenise side by side.  Two neighbours see
the same stretch of text from different starts; from the first pre-token border
that both find, their pre-tokens agree, so there the text can be cut.  The
pieces between such borders are then encoded side by side and joined in order.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.tokens import text_groups

# Pre-tokens: contractions, then runs of letters, of digits or of other marks, each with a space before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARACTERS, OVERLAP = 32_768, 1024


def worker_encoding(ranks_path: str, pattern: str) -> tiktoken.Encoding:
    """The encoding of a rank file (lines of base64 token and rank), kept by this Python worker from task to task."""
    kept = sys.modules.setdefault("lotwise_worker_encodings", ModuleType("lotwise_worker_encodings")).__dict__
    if (ranks_path, pattern) not in kept:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        kept[ranks_path, pattern] = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return kept[ranks_path, pattern]


def safe_borders(text: str, split: regex.Pattern) -> list[int]:
    """Ends of pre-tokens at which a text may be cut.

    The rule for white space looks at the character after it, so none ends with it.
    The last pre-token, or a contraction in the last three characters, may go on
    beyond ``text``; their ends don't count.
    """
    ends = [m.end() for m in split.finditer(text)]
    return [e for e in ends[:-1] if e <= len(text) - 3 and not text[e - 1].isspace()]


def _encode_rows(texts: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    """Replace the last column, ``text``, by its ``ids``."""
    others = texts.columns[:-1]

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = worker_encoding(ranks_path, pattern)
        for batch in batches:
            values = batch.column(len(others)).to_pylist()
            for start, stop in text_groups(values):
                ids = [np.array(encoding.encode_ordinary(t or ""), "<u4").tobytes() for t in values[start:stop]]
                rows = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(ids, pa.binary())], [*others, "ids"])

    return texts.mapInArrow(of_task, texts.select(*others, F.lit(b"").alias("ids")).schema)


def _cuts(texts: DataFrame, pattern: str, size: int, overlap: int) -> DataFrame:
    """Where each text (``key``, ``text``) can be cut: ``cuts``, rising positions about ``size`` characters apart."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                for start in range(0, len(text), size):
                    yield pa.RecordBatch.from_pydict({"key": [key], "start": [start], "part": [text[start:start + size + overlap]]})

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in batches:
            first, last = [], []
            for start, part in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                ends = safe_borders(part, split)
                first.append([start, *(start + e for e in ends if e < overlap)])
                last.append([start + e for e in ends if e >= size])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(first, pa.list_(pa.int64())), pa.array(last, pa.list_(pa.int64()))],
                                             ["key", "start", "first", "last"])

    in_order = Window.partitionBy("key").orderBy("start")
    found = (texts.mapInArrow(chunks, "key string, start long, part string").repartition("key", "start")
             .mapInArrow(borders, "key string, start long, first array<long>, last array<long>")
             .withColumn("cut", F.array_min(F.array_intersect(F.lag("last").over(in_order), "first"))))
    # a chunk's borders are known to be right only if it agreed with all before it
    known = found.withColumn("known", F.every((F.col("start") == 0) | F.col("cut").isNotNull()).over(in_order))
    return known.groupBy("key").agg(F.sort_array(F.collect_list(F.when(F.col("known"), F.col("cut")))).alias("cuts"))


def _encode_long(texts: DataFrame, ranks_path: str, pattern: str, size: int, overlap: int) -> DataFrame:
    """Ids of distinct long texts (``key``, ``text``)."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, cuts in zip(*(c.to_pylist() for c in batch.columns)):
                for nth, (start, stop) in enumerate(zip([0, *cuts], [*cuts, len(text)])):
                    yield pa.RecordBatch.from_pydict({"key": [key], "nth": pa.array([nth], pa.int32()), "text": [text[start:stop]]})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [b"".join(p["ids"] for p in parts) for parts in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["key", "ids"])

    cut = texts.join(_cuts(texts, pattern, size, overlap), "key").mapInArrow(pieces, "key string, nth int, text string")
    encoded = _encode_rows(cut.repartition("key", "nth"), ranks_path, pattern)
    return encoded.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("nth", "ids"))).alias("parts")).mapInArrow(joined, "key string, ids binary")


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, chunk: int = CHUNK_CHARACTERS, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every document.

    No special tokens are recognised or added.  A null or empty text has no ids;
    repeated rows and null ids of documents stay as they are; other columns
    aren't read.  Texts above ``chunk`` characters are encoded in pieces, equal
    ones once.  Where neighbouring chunks of a text agree on no border within
    ``overlap`` characters (one pre-token fills them), all that follows is one piece.
    """
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    long = docs.where(is_long).withColumn("key", F.sha2("text", 256))
    encoded = _encode_long(long.select("key", "text").dropDuplicates(["key"]), ranks_path, pattern, chunk, overlap)
    return _encode_rows(docs.where(~is_long), ranks_path, pattern).unionByName(long.select("doc_id", "key").join(encoded, "key").drop("key"))


def decode(encoded: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``ids`` joined; null where the ids are.

    Bytes are returned as they are: ids cut from a text need not be whole characters.
    A column named ``decoded`` is replaced.
    """
    kept = [c for c in encoded.columns if c.lower() != "decoded"]
    at = [c.lower() for c in kept].index("ids")

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = worker_encoding(ranks_path, pattern)
        for batch in batches:
            texts = [None if ids is None else encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*kept, "decoded"])

    given = encoded.select(*kept)
    return given.mapInArrow(of_task, given.withColumn("decoded", F.lit(None).cast("binary")).schema)
