"""The corpus queries over whole tables against plain Python computations of their digests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotwise.llm import byte_bpe, queries
from lotwise.sources.tables import table_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(request, spark, data_root):
    """A folder of tables and its (doc_id, text) rows."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("set TOKENIZER_DIR to the folder with tokenizer files")
    folder = f"{data_root}/{request.param}"
    return folder, [(r.doc_id, r.text or "") for r in spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text").collect()]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_byte_tokens(spark, corpus):
    folder, docs = corpus
    encoding = byte_bpe.worker_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), byte_bpe.SPLIT_PATTERN)
    ids = [np.array(encoding.encode_ordinary(t), "<u4") for _, t in docs]
    want = Counter((i, len(x), sha(x.tobytes()), sha(t)) for (i, t), x in zip(docs, ids))
    assert Counter(map(tuple, queries.byte_token_digests(spark, folder).collect())) == want


def test_packed_sequences(spark, corpus):
    folder, docs = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in docs}
    rows = queries.packed_sequences(spark, folder).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, parts in pieces.items():
        assert [s for s, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]] and sum(n for _, n in parts) == len(ids[i])
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]] and sum(n for _, n in parts) <= 4096
    assert len(pieces) == len(docs) and len(sequences) <= 1.03 * sum(map(len, ids.values())) / 4096 + 1


def test_repeated_passages(spark, corpus):
    folder, docs = corpus
    words = {i: WORD.findall(t) for i, t in docs}
    first = {}
    for i in sorted(words):
        for w in zip(*[words[i][k:] for k in range(13)]):
            first.setdefault(w, i)
    want = set()
    for i, own in words.items():
        gone = {p for s, w in enumerate(zip(*[own[k:] for k in range(13)])) if first[w] < i for p in range(s, s + 13)}
        want.add((i, len(own), len(gone), sha(" ".join(w for p, w in enumerate(own) if p not in gone))))
    assert set(map(tuple, queries.repeated_passages(spark, folder).collect())) == want


def base_secrets(text):
    found = []
    for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [("assign", m)] * (len(m[1]) >= 6)
    found += [("access", m) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    order = ["assign", "access", "hex"]
    return sorted(((kind, *m.span()) for kind, m in found), key=lambda x: (x[1], order.index(x[0])))


def test_document_secrets(spark, corpus):
    folder, docs = corpus
    got = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    for i, text in docs:
        base = base_secrets(text)
        counts = Counter(kind for kind, _, _ in base)
        named = [f"{kind}:{a}:{b}" for kind, a, b in base]
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].base_sha256) == (counts["assign"], counts["access"], counts["hex"], sha(",".join(named)))
        assert set(named) <= set(got[i].spans.split(",")) | {""}


def fold(i, parts):
    return zlib.crc32(str(i).encode()) % parts


def test_held_out_predictions(spark, corpus):
    folder, docs = corpus
    quality, languages = queries.quality_scores(spark, folder).collect(), queries.document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in quality) == sorted(r.doc_id for r in languages) == sorted(i for i, _ in docs)
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in quality)
    texts, lang = dict(docs), {r.doc_id: r.lang for r in spark.read.parquet(table_path(folder, "documents")).select("doc_id", "lang").collect()}
    for r in languages:
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, texts[r.doc_id])))
    known = [r.lang_pred == lang[r.doc_id] for r in languages if r.held_out and r.lang_pred != "und" and lang[r.doc_id]]
    assert np.mean(known) > 0.9


def test_whitened_embeddings(spark, corpus):
    folder, _ = corpus
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(table_path(folder, "embeddings")).collect()
               if r.embedding is not None and all(v is not None and math.isfinite(v) for v in r.embedding)}
    x = np.array([[math.floor(1024 * v) + 100_000 for v in e] for e in vectors.values()], object)
    n, sums = len(x), x.sum(axis=0)
    deviation = dict(zip(vectors, ((n * x - sums) ** 2).sum(axis=1)))
    y = np.array(n * x - sums, float) / n
    values, axes = np.linalg.eigh(y.T @ y / n)
    want = dict(zip(vectors, np.abs(y @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))))
    rows = queries.whitened_embeddings(spark, folder).collect()
    assert len(rows) == 8 * len(vectors)
    for r in rows:
        assert r.n == n and r.deviation == deviation[r.vec_id] and r.identity_error <= 1e-4
        assert abs(r.whitened) == pytest.approx(want[r.vec_id][r.component - 1], abs=1e-6)
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-6)
