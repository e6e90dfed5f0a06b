"""Token-id output in training order: fixed-stride binary shards.

Texts are tokenised once into sequences of equal length.  A keyed Feistel
permutation gives each sequence its slot in the training order, so no shuffle
buffer or global sort by a random key is needed and any slot can be traced back.
Each shard file holds a range of slots, one record of fixed size per slot: a
reader finds slot ``n`` by arithmetic and resumes anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.hashing import mix
from lotwise.llm.storage import stored
from lotwise.llm.tokens import text_groups, worker_encoder

SEQUENCE_TOKENS = 1024
RECORDS_PER_SHARD = 8192
ROUNDS = 6
ID_TYPE = "<u2"  # two bytes hold ids below 65,536
COMPRESSION_LEVEL = 2  # of sequences on their way to a shard; higher levels save little more


def slots(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The keyed permutation of ``0 .. size - 1``.

    A Feistel network permutes the next larger power of four; values that land
    outside are sent through again (cycle walking) until all are inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for r in range(ROUNDS):
            turn = mix(np.array([(key * ROUNDS + r) & 0xFFFFFFFFFFFFFFFF], np.uint64))
            left, right = right, left ^ (mix(right + turn) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _sequences(path: str, end_id: int, length: int):
    """Join the texts of a task into sequences; the last one is filled with the end id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, count = worker_encoder(path), TaskContext.get().partitionId(), 0
        ids, docs, codec = np.empty(0, np.uint32), np.empty(0, np.int64), pa.Codec("zstd", COMPRESSION_LEVEL)

        def rows(n: int) -> pa.RecordBatch:
            own = docs[:n * length].reshape(n, length)
            parts = [codec.compress(r.tobytes(), asbytes=True) for r in ids[:n * length].astype(ID_TYPE).reshape(n, length)]
            begins = own != -1
            begins[:, 1:] &= own[:, 1:] != own[:, :-1]
            ends = np.append(0, np.cumsum(begins.sum(axis=1))).astype(np.int32)
            return pa.record_batch({"task": pa.array([task] * n, pa.int64()), "nth": pa.array(range(count, count + n), pa.int64()),
                                    "doc_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(own[begins])), "ids": pa.array(parts, pa.binary())})

        for batch in batches:
            texts, keys = batch.column(1).to_pylist(), batch.column(0).fill_null(-1).to_numpy()
            for a, b in text_groups(texts):
                flat, first = encoder.encode(texts[a:b])
                if len(flat) and flat.max() > np.iinfo(ID_TYPE).max:
                    raise ValueError("the tokenizer has ids that a record's two bytes can't hold")
                flat = np.insert(flat, first[1:], end_id)
                ids = np.append(ids, flat)
                docs = np.append(docs, np.repeat(keys[a:b], np.diff(first) + 1))
                n = len(ids) // length
                yield rows(n)
                ids, docs, count = ids[n * length:], docs[n * length:], count + n
        if len(ids):
            fill = length - len(ids)
            ids, docs = np.append(ids, np.full(fill, end_id, np.uint32)), np.append(docs, np.full(fill, docs[-1]))
            yield rows(1)
    return run


def _write(folder: str, length: int, per_shard: int):
    """Write each shard of a task, whose rows come by slot, and report its records."""
    size = length * np.dtype(ID_TYPE).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        shard, out, own = None, None, ""

        def finish() -> None:
            out.close()
            fs.move(own, f"{root}/{shard_name(shard)}")  # a retried task replaces the file by an equal one

        for batch in batches:
            slot, sums = batch.column(0).to_numpy(), []
            for at, ids in zip(slot.tolist(), batch.column(2)):
                if at // per_shard != shard:
                    if out:
                        finish()
                    shard = at // per_shard
                    own = f"{root}/{uuid4().hex}.part"
                    out = fs.open_output_stream(own)
                record = pa.decompress(ids.as_buffer(), size, "zstd", asbytes=True)
                out.write(record)
                sums.append(record)
            yield pa.record_batch({"slot": batch.column(0), "shard": slot // per_shard, "byte_offset": slot % per_shard * size,
                                   "doc_ids": batch.column(1), "record": pa.array(sums, pa.binary())})
        if out:
            finish()
    return run


def shard_name(shard: int) -> str:
    return f"tokens-{shard:08d}.bin"


def write_token_shards(docs: DataFrame, tokenizer_path: str, folder: str, key: int = 1, end_id: int = 2,
                       length: int = SEQUENCE_TOKENS, per_shard: int = RECORDS_PER_SHARD, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Write all texts to ``folder`` (a URI that executors share) and return one row per sequence.

    Rows: ``slot, shard, byte_offset, doc_ids, record_crc32``.  Each text is
    followed by ``end_id``; a null or empty text is that id alone.  A null id
    is left out of ``doc_ids``.  An empty table writes no file.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    table = stored(rows.mapInArrow(_sequences(tokenizer_path, end_id, length),
                                   "task long, nth long, doc_ids array<long>, ids binary"), "sequences")
    size = table.count()
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    tasks = F.broadcast(table.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    place = F.pandas_udf(lambda index: index.__class__(slots(index.to_numpy(), size, key)), "long")
    ordered = (table.join(tasks, "task").select(place(F.col("shift") + F.col("nth")).alias("slot"), "doc_ids", "ids")
               .withColumn("shard", F.floor(F.col("slot") / per_shard))
               .repartitionByRange(max(1, -(-size // per_shard)), "shard").sortWithinPartitions("slot").drop("shard"))
    written = ordered.mapInArrow(_write(folder, length, per_shard),
                                 "slot long, shard long, byte_offset long, doc_ids array<long>, record binary")
    return stored(written.withColumn("record_crc32", F.crc32("record")).drop("record"), "shard-index")


def read_slots(folder: str, first: int, count: int, length: int = SEQUENCE_TOKENS,
               per_shard: int = RECORDS_PER_SHARD) -> Iterator[np.ndarray]:
    """Token ids of the slots from ``first`` on, read in order without an index."""
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    size, slot = length * np.dtype(ID_TYPE).itemsize, first
    while slot < first + count:
        with fs.open_input_file(f"{root}/{shard_name(slot // per_shard)}") as f:
            f.seek(slot % per_shard * size)
            for _ in range(min(first + count, (slot // per_shard + 1) * per_shard) - slot):
                yield np.frombuffer(f.read(size), ID_TYPE)
                slot += 1
