"""Removal of long passages that an earlier document already has.

Seed and extend.  Every window of ``length`` words picks a seed: the smallest
hash among its four-word pieces (winnowing), so equal windows have equal
seeds.  Seeds found in two or more documents mark the places where a repeat
may lie; around them, and only there, whole windows are looked up among those
of earlier documents.  Overlapping windows found this way are the maximal
repeats.  A window needs only the smallest document that has it, so groups of
thousands of copies cost one row per copy and window, never pairs of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.hashing import LAST, collect_filter, gram_hashes, may_hold, owners, whole_grams, word_hashes

WINDOW_WORDS = 13
PIECE_WORDS = 4


def _windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, seed and text number of every window that lies in one text."""
    words, first = word_hashes(texts)
    whole = whole_grams(first, length)
    if not whole.any():
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    windows = gram_hashes(words, length)
    pieces = gram_hashes(words, PIECE_WORDS)
    seeds = np.full(len(windows), LAST)
    for j in range(length - PIECE_WORDS + 1):
        np.minimum(seeds, pieces[j:j + len(seeds)], out=seeds)
    return windows[whole], seeds[whole], owners(first)[:len(whole)][whole]


def _seed_rows(length: int):
    """Per batch, each seed once, or twice if several documents have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, seeds, text = _windows(batch.column(1), length)
            order = np.lexsort((text, seeds))
            seeds, text = seeds[order], text[order]
            new = np.ones(len(seeds), bool)
            new[1:] = (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1])
            seeds = seeds[new]
            third = np.zeros(len(seeds), bool)
            third[2:] = seeds[2:] == seeds[:-2]
            yield pa.record_batch({"hash": seeds[~third].view(np.int64)})
    return run


def _window_rows(length: int, seeds):
    """The windows whose seed may be shared, once per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, seed, text = _windows(batch.column(1), length)
            use = may_hold(seeds.value, seed)
            yield pa.record_batch({"hash": windows[use].view(np.int64), "doc": batch.column(0).to_numpy()[text[use]]})
    return run


def _removal(length: int):
    """Cut the covered words out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, repeats in zip(batch.column(1), batch.column(2)):
                parts = (text.as_py() or "").encode().split()
                gone = np.zeros(len(parts), bool)
                if repeats.is_valid:
                    words, _ = word_hashes(pa.array([text.as_py()], pa.string()))
                    hits = np.flatnonzero(np.isin(gram_hashes(words, length).view(np.int64), repeats.values.to_numpy()))
                    depth = np.zeros(len(parts) + 1, np.int64)
                    np.add.at(depth, hits, 1)
                    np.add.at(depth, hits + length, -1)
                    gone = np.cumsum(depth)[:-1] > 0
                counts.append(len(parts))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(parts, gone.tolist()) if not g).decode())
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(counts, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string())})
    return run


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   length: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a ``length``-word window that a document with a smaller id has.

    Returns ``doc_id, n_words, n_removed, text`` for each row, the text as its
    kept words joined by one space.  Windows are judged on the input, not on
    what is left.  Null and empty texts have no words; rows that share an id
    don't count as earlier than one another; rows with a null id stay whole
    and count as no one's source.  Words are compared as 64-bit hashes of
    windows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = rows.where("doc_id is not null and text is not null")

    seeds = known.mapInArrow(_seed_rows(length), "hash long").groupBy("hash").count().where("count > 1").select("hash").persist()
    seed_filter = spark.sparkContext.broadcast(collect_filter(seeds, "hash", seeds.count()))
    seeds.unpersist()
    windows = known.mapInArrow(_window_rows(length, seed_filter), "hash long, doc long")
    earliest = windows.groupBy("hash").agg(F.min("doc").alias("first"))
    repeats = (windows.join(earliest, "hash").where("doc > first")
               .groupBy("doc").agg(F.collect_list("hash").alias("repeats")))
    return (rows.join(repeats, rows["doc_id"] == repeats["doc"], "left").select("doc_id", "text", "repeats")
            .mapInArrow(_removal(length), "doc_id long, n_words long, n_removed long, text string"))
