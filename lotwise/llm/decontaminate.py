"""Benchmark decontamination: MinHash containment search, verified by exact shingle containment.

A test item of a few dozen words inside a document of thousands has a tiny
Jaccard similarity, so signatures of equal size on both sides would miss it.
Here the sketch belongs to the item and grows with it: a document that holds the
share t of an item's n shingles must hold one of the ``n - ceil(t * n) + 1``
smallest of their hashes.  Items are partitioned by size; in each partition the
sketch is as large as its smallest item allows, so none is missed.

Documents are joined with sketches only.  The few pairs found are candidates,
and only for these are all shingles of document and item compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.expressions import shingle_hashes
from lotwise.llm.storage import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Sketches and candidates up to this many rows (16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def folded_words(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits, so that case and punctuation don't hide a copy."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def _shingles(rows: DataFrame, key: str, k: int) -> DataFrame:
    """``key, shingles``: the distinct shingle hashes of each text, ascending."""
    return rows.select(key, F.sort_array(F.array_distinct(shingle_hashes(folded_words(F.col("text")), k))).alias("shingles"))


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """``item, shingle``: the smallest of the shingles ``wanted`` of each item, of which every document that holds enough of it has one.

    Sizes from one power of two to the next are one partition.  The part of an
    item that may be missing is ``n - ceil(t * n)`` shingles; the sketch has one more,
    taken for the largest size of the partition, but never more than the item has.
    """
    n = F.size("wanted")
    largest = F.pow(F.lit(2), F.floor(F.log2(n)) + 1) - 1
    spare = F.floor(largest * (1 - threshold) + 1e-9).cast("int")
    return items.where(n > 0).select("item", F.explode(F.slice("wanted", 1, F.least(n, spare + 1))).alias("shingle"))


def _bounded(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text: str = "text", threshold: float = CONTAINMENT, k: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs of a document and a test item of which it holds the share ``threshold`` or more.

    Returns ``doc_id, item_id, n_shingles, n_found, containment``.  Texts that
    are null, empty or shorter than ``k`` words have no shingles and match
    nothing; ties and repeated rows give one pair; a null document id is
    reported as null.  Other columns aren't read.  Very long texts are one row of shingles each.
    Shingles are compared as 64-bit hashes.
    """
    texts = docs.select(F.xxhash64(doc_id, text).alias("row"), F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    known = _shingles(items.select(F.col(item_id).alias("item"), F.col(text).alias("text")).distinct(), "item", k).withColumnRenamed("shingles", "wanted")
    sketches = _bounded(item_sketches(known, threshold))
    met = _shingles(texts, "row", k).select("row", F.explode("shingles").alias("shingle")).join(sketches, "shingle")
    candidates = _bounded(stored(met.select("row", "item").distinct(), "leak-candidates"))  # so no text is shuffled to meet them
    n, found = F.size("wanted"), F.size(F.array_intersect("wanted", "shingles"))
    pairs = texts.join(candidates, "row").select("doc", "item", shingle_hashes(folded_words(F.col("text")), k).alias("shingles")).join(known, "item")
    return (pairs.select("doc", "item", n.alias("n"), found.alias("found")).groupBy("doc", "item", "n").agg(F.max("found").alias("found")).where(F.col("found") >= F.col("n") * threshold - 1e-9)
            .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), F.col("n").cast("long").alias("n_shingles"),
                    F.col("found").cast("long").alias("n_found"), (F.col("found") / F.col("n")).alias("containment")))


def drop_leaking(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a test item; documents with a null id stay."""
    leaks = find_leaks(docs, items, doc_id, **options).select(doc_id).distinct()
    return docs.join(leaks, doc_id, "left_anti")
