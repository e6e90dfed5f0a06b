"""Corpus preparation from raw documents to packed training sequences.

Stages run in the order of ``STAGES``.  Each takes the table that the stage
before it wrote and returns the one that the next reads, so no plan grows beyond
one of them.  ``run`` with the folder of a failed run resumes at the stage that failed.

Every stage takes an empty table, null and empty texts, repeated rows and any
further columns (names that begin with ``_`` are reserved), and works on whole texts of any length.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import decontaminate, jaccard, line_templates, packing, quality_rules, queries
from lotwise.llm.storage import stored
from lotwise.session import new_work_dir
from lotwise.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule; empty ones go."""
    whole = docs.select(F.struct("*").alias("_row"), "text")  # a column may have the name of a measure
    return quality_rules.apply_quality_rules(whole).where("kept").select("_row.*")


def _with_words(cut: DataFrame, columns: list[str]) -> DataFrame:
    """Documents after lines were cut; one left with no word goes, as earlier documents hold all of it."""
    cut = cut.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return cut.select(*columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many have.

    Lines that only a few share stay until copies are gone: a near copy that
    has lost them is no longer like its original, and its remains would be kept.
    """
    return _with_words(line_templates.drop_recurring_lines(docs, long_documents=line_templates.LEAST_DOCUMENTS), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates; repeated rows once."""
    groups = jaccard.similar_components(docs, k=SHINGLE_WORDS, percent=SIMILARITY_PERCENT)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    own = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))  # rows without an id are told apart by their text
    return docs.join(copies, "doc_id", "left_anti").withColumn("_own", own).dropDuplicates(["doc_id", "_own"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, without the long lines that an earlier one of them has.

    These lines are cut last, so that the document that keeps one is not dropped later.
    """
    clean = stored(decontaminate.drop_leaking(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select(*docs.columns), "clean-documents")
    return _with_words(line_templates.drop_repeated_long_lines(clean), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies among the training sequences."""
    return packing.pack(queries.measured_pieces(docs))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def _finished(spark: SparkSession, marker: str) -> bool:
    try:
        return not spark.read.schema("id long").parquet(marker).isEmpty()
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return False
        raise


def run(spark: SparkSession, sf_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result but the last is written and read again.

    ``run_dir`` (default: a new folder in the shared one) holds the results, and a marker for
    each finished stage: such stages are not repeated when the folder is given again.
    """
    folder = run_dir or new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        path, marker = (f"{folder}/{part}/{name.replace(' ', '-')}" for part in ("stages", "finished"))
        if not _finished(spark, marker):
            stage(spark, docs, sf_dir).write.mode("overwrite").option("compression", "zstd").parquet(path)
            spark.range(1).write.mode("overwrite").parquet(marker)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
