"""Text quality classifier: a byte-level convolutional network in numpy.

Bytes are embedded and met by learned filters; the text is covered by
overlapping chunks, and each chunk keeps its filters' largest responses.  A
second layer reads the chunks, its largest responses over the whole document
are combined into one probability.  The network is fitted on a bounded sample
of labelled texts; scoring reads every byte of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, STEP = 256, 192  # bytes of a chunk, and from one chunk to the next
WIDTH, STRIDE = 7, 2  # bytes under a filter, and from one place to the next
EMBEDDING, FILTERS, HIDDEN = 8, 24, 12
SAMPLE_PER_LABEL = 900  # labelled texts to learn from, expected
SAMPLE_BYTES = 6144  # longer texts are not learned from
EPOCHS, BATCH, RATE = 8, 32, 0.01
CHUNKS_AT_ONCE = 512


def chunks_of(text: bytes) -> np.ndarray:
    """Overlapping chunks that cover the text, padded with zero bytes; an empty text has one."""
    n = 1 + max(0, -(-(len(text) - CHUNK) // STEP))
    padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def new_network(seed: int = 11) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    shapes = {"embed": (256, EMBEDDING), "filters": (WIDTH * EMBEDDING, FILTERS), "filter_bias": (FILTERS,),
              "hidden": (FILTERS, HIDDEN), "hidden_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
    return {k: (np.zeros(s) if "bias" in k else rng.normal(0, 1 / np.sqrt(s[0] if k != "embed" else 2), s)).astype(np.float32)
            for k, s in shapes.items()}


def _windows(net: dict, chunks: np.ndarray) -> np.ndarray:
    """Embedded bytes under the filters: chunk x place x (byte, embedding)."""
    places = np.lib.stride_tricks.sliding_window_view(chunks, WIDTH, axis=1)[:, ::STRIDE]
    return net["embed"][places].reshape(len(chunks), places.shape[1], WIDTH * EMBEDDING)


def _chunk_layer(net: dict, chunks: np.ndarray) -> tuple[np.ndarray, ...]:
    seen = _windows(net, chunks)
    responses = (seen.reshape(-1, seen.shape[2]) @ net["filters"]).reshape(len(chunks), -1, FILTERS)
    pooled = np.maximum(responses.max(axis=1) + net["filter_bias"], 0)
    return responses, pooled, pooled @ net["hidden"] + net["hidden_bias"]


def probabilities(net: dict, texts: list[bytes]) -> np.ndarray:
    """Probability of label 1 for each text, from all of its chunks."""
    parts = [chunks_of(t) for t in texts]
    first = np.cumsum([0, *map(len, parts)])[:-1]
    every = np.concatenate(parts)
    hidden = np.concatenate([_chunk_layer(net, every[i:i + CHUNKS_AT_ONCE])[2] for i in range(0, len(every), CHUNKS_AT_ONCE)])
    best = np.maximum(np.maximum.reduceat(hidden, first), 0)
    return 1 / (1 + np.exp(-(best @ net["out"] + net["out_bias"][0]).astype(np.float64)))


def _gradients(net: dict, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
    parts = [chunks_of(t) for t in texts]
    edges = np.cumsum([0, *map(len, parts)])
    chunks = np.concatenate(parts)
    responses, pooled, hidden = _chunk_layer(net, chunks)
    top = np.stack([hidden[a:b].argmax(axis=0) + a for a, b in zip(edges[:-1], edges[1:])])
    best = np.maximum(np.take_along_axis(hidden, top, 0), 0)
    error = (1 / (1 + np.exp(-(best @ net["out"] + net["out_bias"]))) - labels).astype(np.float32) / len(labels)
    d_hidden = np.zeros_like(hidden)
    np.add.at(d_hidden, (top, np.arange(HIDDEN)), error[:, None] * net["out"] * (best > 0))
    d_pooled = (d_hidden @ net["hidden"].T) * (pooled > 0)
    chunk, unit = np.nonzero(d_pooled)
    place = responses.argmax(axis=1)[chunk, unit] * STRIDE
    value = d_pooled[chunk, unit]
    read = chunks[chunk[:, None], place[:, None] + np.arange(WIDTH)]
    d_filters = np.zeros((FILTERS, WIDTH * EMBEDDING), np.float32)
    np.add.at(d_filters, unit, value[:, None] * net["embed"][read].reshape(len(read), -1))
    d_embed = np.zeros_like(net["embed"])
    np.add.at(d_embed, read, (value[:, None] * net["filters"].T[unit]).reshape(len(read), WIDTH, EMBEDDING))
    return {"embed": d_embed, "filters": d_filters.T, "filter_bias": d_pooled.sum(0), "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(0), "out": best.T @ error, "out_bias": error.sum(keepdims=True)}


def fit_network(texts: list[bytes], labels: list[int], epochs: int = EPOCHS, seed: int = 11) -> dict[str, np.ndarray]:
    """Fit by Adam on shuffled batches; the same rows give the same network."""
    net, rng = new_network(seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    target, step = np.asarray(labels, np.float32), 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            pick, step = order[i:i + BATCH], step + 1
            rate = RATE * (1 - epoch / epochs)
            for k, g in _gradients(net, [texts[j] for j in pick], target[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                net[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-7)).astype(np.float32)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
                per_label: int = SAMPLE_PER_LABEL) -> dict[str, np.ndarray]:
    """Fit on about ``per_label`` hash-chosen texts of each label, none over ``SAMPLE_BYTES`` bytes.

    Rows without id, label or text are not learned from.  With no labelled
    text the network stays untrained.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(doc_id, label).distinct()
    sizes = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(F.lit("quality sample"), F.col(doc_id)), F.lit(1 << 30)) / float(1 << 30)
    chance = F.when(F.col(label) == 1, F.lit(min(1.0, per_label / max(1, sizes.get(1, 0))))).otherwise(
        F.lit(min(1.0, per_label / max(1, sizes.get(0, 0)))))
    chosen = F.broadcast(known.where(place < chance))  # about two times per_label rows
    rows = (docs.select(doc_id, text).where(F.octet_length(text) <= SAMPLE_BYTES).join(chosen, doc_id)
            .select(doc_id, text, label).orderBy(doc_id, text).collect())
    return fit_network([r[text].encode() for r in rows], [r[label] for r in rows])


def _score(net):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            scores = [probabilities(net.value, texts[i:i + 256]) for i in range(0, len(texts), 256)]
            yield pa.record_batch({"doc_id": batch.column(0), "score": np.concatenate([np.empty(0), *scores])})
    return run


def score_quality(docs: DataFrame, net: dict[str, np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the probability of label 1; a null text is scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(net)
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(_score(shared), "doc_id long, score double"))
