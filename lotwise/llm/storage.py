"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lotwise.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return it read back.

    Later steps then neither repeat the work nor depend on any executor.
    """
    return _written(df, new_work_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``stored`` for tables that only steps within the block read: their folders are removed at its end.

    What is made from them must be written before that.
    """
    made = []

    def kept_for_now(df: DataFrame, name: str) -> DataFrame:
        made.append(new_work_dir(spark, name))
        return _written(df, made[-1])

    try:
        yield kept_for_now
    finally:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        for path in map(hadoop.Path, made):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
