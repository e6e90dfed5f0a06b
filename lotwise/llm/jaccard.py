"""Exact n-gram Jaccard join: documents linked at a least similarity, and their connected components.

The join is the product of the sparse matrix document x n-gram with its own
transpose, of which only entries above a size-derived bound matter.  Two sets
of at most m n-grams with similarity t differ in at most
``d = 2 m (1 - t) / (1 + t)`` of them.  The n-gram columns are therefore dealt
into more than d blocks: a pair above the bound agrees on a whole block, and a
pair that agrees on none is discarded before anything is multiplied.  Overlap
counts are then accumulated only for pairs that share a block.

Before texts are compared, two sketches per document discard pairs below the
bound.  The parity of the n-grams in each of 512 bins differs between two sets
in no more bins than the sets differ in n-grams.  For large sets, which fill
all bins, one bit of the smallest hash in each of 256 bins is compared: sets of
similarity t differ in about ``128 (1 - t)`` of them.

Groups of copies stay linear: equal n-gram sets are one class, and within a
block's group members are first compared with one pivot, then in rounds with a
few members of the group's largest part, as long as that joins many.  Only
members still apart are compared with the rest of the group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.hashing import collect_filter, gram_hashes, may_hold, mix, owners, whole_grams, word_hashes
from lotwise.llm.storage import stored

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 85
# Documents are compared within bands of set sizes; each band is wider than the last by this factor.
BAND = 1.6
# Blocks beyond those that two similar sets can differ in.
SPARE_BLOCKS = 3
SKETCH_BITS, PARITY_BITS = 256, 512
SKETCH = [f"s{i}" for i in range((SKETCH_BITS + PARITY_BITS) // 64)]
# Sketches of a pair at the bound differ in so many bits more with a chance under 1 in 10^10.
SKETCH_SLACK = 40
# Members of a group's largest part that each member apart is compared with in a round.
PARTNERS = 3


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes per text, sorted; text i has ``first[i]:first[i + 1]``.

    A text of fewer than ``k`` words, but at least one, has its whole word
    sequence as its only shingle.
    """
    words, first = word_hashes(texts, fold_case=True)
    whole = whole_grams(first, k)
    grams, owner = gram_hashes(words, k)[whole], owners(first)[:len(whole)][whole]
    sizes = np.diff(first)
    for i in np.flatnonzero((sizes > 0) & (sizes < k)):
        part = gram_hashes(words[first[i]:first[i + 1]], int(sizes[i]))
        grams, owner = np.append(grams, mix(part + np.uint64(sizes[i]))), np.append(owner, i)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(sizes) + 1))


def _blocks(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the blocks of one set, for its band of sizes and for the next if a partner may be there.

    Blocks without n-grams have no key, or unrelated sets would meet there.  If two
    similar sets agree on no others, each has its n-grams in no more blocks than
    it may differ in from a similar set.  Such a set also has its smallest n-grams
    as keys, one more than may be missing from a similar set, so these have one in common.
    """
    keys, n = [], len(grams)
    band = int(math.log(n) / math.log(BAND))
    for b in (band, band + 1):
        low, high = BAND ** b, BAND ** (b + 1)
        if b > band and n * 100 < low * percent:
            continue
        bound = int(2 * high * (100 - percent) / (100 + percent))
        blocks = bound + 1 + (SPARE_BLOCKS if bound else 0)
        sums, held = np.zeros(blocks, np.uint64), np.zeros(blocks, bool)
        place = (grams % np.uint64(blocks)).astype(np.int64)
        np.add.at(sums, place, mix(grams))
        held[place] = True
        keys.append(mix(sums[held] + mix(np.flatnonzero(held).astype(np.uint64) + np.uint64((b + 1) << 32))))
        if held.sum() <= min(bound, n * (100 - percent) // percent):
            keys.append(mix(grams[:n - -(-n * percent // 100) + 1] + np.uint64(b + 1)))
    return np.concatenate(keys)


def _sketches(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twelve 64-bit words per set: a bit of the smallest hash in each of 256 bins, then the parity of 512 bins."""
    texts = len(first) - 1
    bins = np.repeat(np.arange(texts), np.diff(first)) * SKETCH_BITS + (grams & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    bits = np.zeros(texts * SKETCH_BITS, np.uint8)
    bits[bins[::-1]] = ((grams >> np.uint64(8)) & np.uint64(1)).astype(np.uint8)[::-1]  # hashes ascend, so the smallest is written last
    bins = np.repeat(np.arange(texts), np.diff(first)) * PARITY_BITS + (grams >> np.uint64(16) & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    parity = (np.bincount(bins, minlength=texts * PARITY_BITS) & 1).astype(np.uint8)
    return np.packbits(np.hstack([bits.reshape(texts, -1), parity.reshape(texts, -1)]), axis=1).view(np.int64)


def _profiles(k: int, percent: int):
    """Size, identity, sketch and block keys of each document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, first = shingle_sets(batch.column(1), k)
            sums = np.cumsum(np.append(np.uint64(0), mix(grams)), dtype=np.uint64)
            n = np.diff(first)
            own = mix((sums[first[1:]] - sums[first[:-1]]) ^ n.astype(np.uint64)).view(np.int64)
            none = np.empty(0, np.uint64)
            keys = [_blocks(grams[a:b], percent) if b > a else none for a, b in zip(first[:-1], first[1:])]
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.record_batch({"doc_id": batch.column(0), "n_shingles": n, "class": own}
                                  | dict(zip(SKETCH, _sketches(grams, first).T.copy()))
                                  | {"keys": pa.ListArray.from_arrays(ends, np.concatenate([none, *keys]).view(np.int64))})
    return run


def _block_rows(known):
    """``key, doc`` for each block of a document whose key may be in the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).flatten().to_numpy()
            docs = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            keep = may_hold(known.value, keys.view(np.uint64))
            yield pa.record_batch({"key": keys[keep], "doc": docs[keep]})
    return run


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of ids, so that neighbouring ids fill a filter evenly."""
    for batch in batches:
        yield pa.record_batch({"hash": mix(batch.column(0).to_numpy().astype(np.uint64)).view(np.int64)})


def _named(ids):
    """Rows whose document may be in the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(ids.value, mix(batch.column(0).to_numpy().astype(np.uint64)))))
    return run


def _similar(k: int, percent: int):
    """Keep the pairs whose overlap reaches the bound."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, a = shingle_sets(batch.column(2), k)
            right, b = shingle_sets(batch.column(3), k)
            keep = []
            for i in range(len(batch)):
                x, y = left[a[i]:a[i + 1]], right[b[i]:b[i + 1]]
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _allowed(percent: int) -> Column:
    """Whether the sizes and sketches of documents a and b allow the similarity."""
    apart = [F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH]
    smallest, parity = reduce(add, apart[:SKETCH_BITS // 64]), reduce(add, apart[SKETCH_BITS // 64:])
    return ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            & (parity * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
            & (smallest <= SKETCH_BITS * (100 - percent) // 200 + SKETCH_SLACK))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node of ``a, b`` links.

    Each pass links every node to the smallest neighbour of its neighbourhood
    (large star, then small star), so long chains shorten quickly.  Passes end
    when each node has one link, to a node that has no smaller neighbour.
    """
    edges = stored(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    while True:
        branching = edges.groupBy("a").count().where("count > 1").select("a")
        chained = edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a")
        if branching.isEmpty() and chained.isEmpty():
            return edges.selectExpr("a AS node", "b AS component")
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(least, "a").where("b > a").selectExpr("b AS a", "low AS b").where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").where("b <> low").selectExpr("b AS a", "low AS b")
                 .union(least.selectExpr("a", "low AS b"))).where("a <> b").distinct()
        edges = stored(small, "links")


def similar_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int = SHINGLE_WORDS,
                       percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``k``-word shingles (A-Z as a-z) is ``percent`` per cent or more;
    ``component_id`` is the smallest id reachable by links.  Null and empty
    texts have an empty set and are linked with nothing; rows with a null id
    are returned with a null component and link nothing; repeated rows share a
    class.  Shingles are compared as 64-bit hashes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = rows.where("doc_id is not null and text is not null")
    sketches = ", ".join(f"{c} long" for c in SKETCH)
    sets = stored(rows.mapInArrow(_profiles(k, percent), f"doc_id long, n_shingles long, class long, {sketches}, keys array<long>"),
                  "shingle-sets")
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("doc"))
    shapes = (sets.where("n_shingles > 0").join(classes, "class").where("doc_id = doc").dropDuplicates(["doc"])
              .selectExpr("doc", "n_shingles AS n", *SKETCH))

    # blocks that two or more documents share
    held = sets.where("n_shingles > 0 and doc_id is not null").select("doc_id", "keys")
    keys = held.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1").select("key").persist()
    bitmap = spark.sparkContext.broadcast(collect_filter(keys, "key", keys.count()))
    keys.unpersist()
    blocks = stored(held.mapInArrow(_block_rows(bitmap), "key long, doc long").join(classes, "doc", "left_semi"), "blocks")
    shared = blocks.groupBy("key").agg(F.min("doc").alias("pivot"), F.max("doc").alias("last")).where("pivot < last")
    members = blocks.join(shared.select("key", "pivot"), "key")

    def shaped(frame: DataFrame, side: str) -> DataFrame:
        """Size and sketches of the document in column ``side``."""
        return frame.join(shapes.toDF(side, *[f"{c}_{side}" for c in shapes.columns[1:]]), side)

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs whose sizes and sketches allow the similarity."""
        return shaped(shaped(pairs, "a"), "b").where(_allowed(percent)).select("a", "b")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """Pairs whose texts have the similarity."""
        pairs = stored(pairs, name)
        if pairs.isEmpty():
            return pairs
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().persist()
        spread = ids.mapInArrow(_spread, "hash long")
        wanted = spark.sparkContext.broadcast(collect_filter(spread, "hash", ids.count()))
        ids.unpersist()
        texts = known.mapInArrow(_named(wanted), "doc_id long, text string").dropDuplicates(["doc_id"])
        with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        with_b = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        return with_b.select("a", "b", "text_a", "text_b").mapInArrow(_similar(k, percent), "a long, b long")

    # each document against the first likely pivot of its blocks
    stars = likely(members.where("doc <> pivot").selectExpr("doc AS a", "pivot AS b").distinct()).groupBy("a").agg(F.min("b").alias("b"))
    links = stored(linked(stars, "stars"), "links")
    turn = 0
    while True:
        components = connected_components(links)
        grouped = (members.join(components, members["doc"] == components["node"], "left")
                   .select("key", "doc", F.coalesce("component", "doc").alias("component")))
        sizes = grouped.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
        main = (sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("parts"))
                .where("parts > 1"))
        open_blocks = stored(grouped.join(main, "key"), "open-blocks")
        if open_blocks.isEmpty():
            break
        apart = open_blocks.where("component <> main").selectExpr("key", "doc AS a", "component AS component_a")
        picks = [F.min_by("doc", F.xxhash64("doc", F.lit(turn * PARTNERS + i))) for i in range(PARTNERS)]
        partners = open_blocks.where("component = main").groupBy("key").agg(F.array_distinct(F.array(*picks)).alias("partners"))
        tries = likely(apart.join(partners, "key").select("a", F.explode("partners").alias("b")).distinct())
        turn_key = F.xxhash64("b", F.lit(turn))
        tries = tries.groupBy("a").agg(F.min_by("b", turn_key).alias("b"), F.max_by("b", turn_key).alias("other"))
        found = stored(linked(tries.select("a", F.explode(F.array_distinct(F.array("b", "other"))).alias("b")), "tries"), "links")
        links, turn = stored(links.union(found), "links"), turn + 1
        if found.count() * 10 <= apart.select("a").distinct().count():
            # members still apart: compare them with all others of their blocks
            rest = shaped(open_blocks.selectExpr("key", "doc AS b", "component AS component_b"), "b")
            pairs = (shaped(apart, "a").join(rest, "key").where(_allowed(percent) & (F.col("component_a") != F.col("component_b")))
                     .selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
            components = connected_components(links.union(linked(pairs, "remaining-pairs")))
            break

    labels = (classes.join(components, classes["doc"] == components["node"], "left")
              .select("class", F.coalesce("component", "doc").alias("component")))
    return (sets.join(labels, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
