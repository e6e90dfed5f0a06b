"""Sequence packing: shortest-pack-first over the length histogram.

Documents are cut at the sequence length; what remains of each is packed.
Packing works on the histogram of lengths, not on documents: lengths are
placed longest first into the emptiest pack that has room, and a pack is a
pattern of lengths with a count.  The plan's size depends on the sequence
length alone.  Pieces then find their place in the plan by their rank among
pieces of equal length.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.tokens import text_groups, worker_encoder
from lotwise.llm.storage import stored

CAPACITY = 4096
ROWS_PER_BUCKET = 1000
LEAST_BUCKETS = 256


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(count, lengths)`` patterns that place every piece; lengths sum to ``capacity`` at most."""
    by_size: dict[int, list[tuple[int, list[int]]]] = {}
    for length in sorted(histogram, reverse=True):
        left, size = histogram[length], 1
        while left > 0:
            while size <= capacity - length and size not in by_size:
                size += 1
            if size > capacity - length:
                by_size.setdefault(length, []).append((left, [length]))
                break
            count, lengths = by_size[size].pop()
            if not by_size[size]:
                del by_size[size]
            used = min(left, count)
            by_size.setdefault(size + length, []).append((used, [*lengths, length]))
            if count > used:
                by_size.setdefault(size, []).append((count - used, lengths))
            left -= used
    return join_packs([pack for size in sorted(by_size) for pack in by_size[size]], capacity)


def join_packs(packs: list[tuple[int, list[int]]], capacity: int) -> list[tuple[int, list[int]]]:
    """Fewer packs from the same pieces: fullest first, each takes copies of itself, then the largest other that fits.

    Where many lengths occur, hardly any pack has room for another; with few, most have.
    """
    left, done = sorted((sum(lengths), count, lengths) for count, lengths in packs), []
    while left:
        size, count, lengths = left.pop()
        if (copies := min(count, capacity // size)) > 1:
            insort(left, (size * copies, count // copies, lengths * copies))
            if rest := count % copies:
                insort(left, (size * rest, 1, lengths * rest))
        elif at := bisect_right(left, capacity - size, key=lambda pack: pack[0]):
            other_size, other_count, other = left.pop(at - 1)
            both = min(count, other_count)
            insort(left, (size + other_size, both, lengths + other))
            for more, s, part in ((count - both, size, lengths), (other_count - both, other_size, other)):
                if more:
                    insort(left, (s, more, part))
        else:
            done.append((count, lengths))
    return done


def _places(packs: list[tuple[int, list[int]]], capacity: int) -> np.ndarray:
    """Columns: first key of a run of pieces, its first sequence, its offset.  Key: length and rank in one number."""
    rows, next_rank, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for count, lengths in packs:
        offset = 0
        for length in lengths:
            rows.append(((length << 48) + int(next_rank[length]), sequence, offset))
            next_rank[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def _cut(path: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in text_groups(texts):
                flat, first = encoder.encode(texts[a:b])
                rows = []
                for i in range(b - a):
                    ids = np.append(flat[first[i]:first[i + 1]], np.uint32(end_id)).astype("<u4")
                    rows += [(a + i, s, len(ids), ids[s:s + capacity].tobytes()) for s in range(0, len(ids), capacity)]
                owner, start, total, ids = zip(*rows)
                yield pa.record_batch({"doc_id": batch.column(0).take(pa.array(owner)), "start": pa.array(start, pa.int64()),
                                       "doc_tokens": pa.array(total, pa.int64()), "ids": pa.array(ids, pa.binary())})
    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = CAPACITY,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each text followed by ``end_id``, cut into pieces of ``capacity`` ids at most.

    Returns ``doc_id, start, doc_tokens, ids`` (little-endian unsigned 32-bit).
    A null or empty text is the end id alone.
    """
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_cut(tokenizer_path, end_id, capacity), "doc_id long, start long, doc_tokens long, ids binary"))


def _assign(places):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = places.value.T
        for batch in batches:
            rank = batch.column(batch.schema.get_field_index("_rank")).to_numpy()
            key = (batch.column(batch.schema.get_field_index("length")).to_numpy() << 48) + rank
            at = np.searchsorted(keys, key, side="right") - 1
            kept = batch.select([n for n in batch.schema.names if n != "_rank"])
            yield pa.record_batch([*kept.columns, pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                                  names=[*kept.schema.names, "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Offsets in a sequence leave no gap.  Equal rows are separate pieces.  An
    empty table gives an empty one.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(*names).withColumn("length", F.col("length").cast("long")), "pieces")
    histogram = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # capacity rows at most
    buckets = max(LEAST_BUCKETS, math.ceil(sum(histogram.values()) / ROWS_PER_BUCKET))
    places = spark.sparkContext.broadcast(_places(plan_packs(histogram, capacity), capacity))
    # ranks among equal lengths: within hashed buckets, then shifted by the earlier buckets' counts
    order = F.xxhash64(*names)
    rows = rows.withColumn("_bucket", F.pmod(order, F.lit(buckets)))
    within = Window.partitionBy("length", "_bucket").orderBy(order)
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (rows.groupBy("length", "_bucket").count()
              .select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift")))
    ranked = (rows.withColumn("_nth", F.row_number().over(within) - 1).join(shifts, ["length", "_bucket"])
              .withColumn("_rank", F.col("_nth") + F.col("_shift")).select(*names, "_rank"))
    schema = rows.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(_assign(places), schema)
