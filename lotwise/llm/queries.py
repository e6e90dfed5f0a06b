"""Queries over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import (byte_bpe, decontaminate, jaccard, language, line_templates, packing, quality_cnn, quality_rules, secret_scan,
                         spelling, substrings, token_shards, whitening)
from lotwise.session import new_work_dir
from lotwise.sources.tables import table_path

KEEP_SCORE = 0.3
TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(parts: int, key: str = "doc_id") -> Column:
    """A row's fold: the CRC-32 of its id, as text, modulo ``parts``; null where the id is."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts))


def _held_out(parts: int, fold: int) -> Column:
    return F.coalesce(_fold(parts) == fold, F.lit(False)).alias("held_out")


def measured_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of tokenised documents with their length and checksum in place of the ids."""
    return packing.token_pieces(docs, _tokenizer()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share they hold."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the byte network, learned outside fold 0 of 5."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = quality_cnn.score_quality(docs, quality_cnn.fit_quality(docs, labels.where(_fold(5) != 0)))
    return scored.select("doc_id", _held_out(5, 0), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies among sequences of 4096 tokens."""
    return packing.pack(measured_pieces(_table(spark, data_dir, "documents")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned outside fold 2 of 4."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    return language.predict_languages(docs, model).select("doc_id", _held_out(4, 2), "lang_pred", "score")


def training_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order; one row per sequence."""
    return token_shards.write_token_shards(_table(spark, data_dir, "documents"), _tokenizer(), new_work_dir(spark, "token-shards"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that an earlier document has in a run of 13, and a digest of the rest."""
    return substrings.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their spans and all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    basic = of("assign", "access", "hex")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.apply_quality_rules(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those linked by 85 % of their four-word shingles."""
    return jaccard.similar_components(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight leading components, each with variance one; one row per vector and component."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    shares = F.lit([float(v) / model.total_variance for v in model.variances]).cast("array<double>")
    return (whitening.whiten(vectors, model).select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("nth", "whitened"))
            .select("vec_id", (F.col("nth") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, "nth").alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level tokens, and a digest of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    return byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
