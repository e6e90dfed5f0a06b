"""Declared schemas and readers/writers for raw posts, delivered scores and the site directory.

Schemas are declared, never inferred: a scan of a 100 TB table to infer types
would read it twice, and inferred types change with the data.  Numeric and
date fields of raw posts stay text here and are parsed by the cleaning job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()

POSTS_SCHEMA = T.StructType([
    T.StructField("id", _L), T.StructField("url", _S), T.StructField("region", _S),
    T.StructField("region_url", _S), T.StructField("price", _S), T.StructField("year", _S),
    T.StructField("manufacturer", _S), T.StructField("model", _S), T.StructField("condition", _S),
    T.StructField("cylinders", _S), T.StructField("fuel", _S), T.StructField("odometer", _S),
    T.StructField("title_status", _S), T.StructField("transmission", _S), T.StructField("VIN", _S),
    T.StructField("drive", _S), T.StructField("size", _S), T.StructField("type", _S),
    T.StructField("paint_color", _S), T.StructField("image_url", _S), T.StructField("description", _S),
    T.StructField("county", _S), T.StructField("state", _S), T.StructField("lat", _D),
    T.StructField("long", _D), T.StructField("posting_date", _S), T.StructField("scraped_at", _TS),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("post_id", _L), T.StructField("model_name", _S), T.StructField("role", _S),
    T.StructField("pred_log", _D), T.StructField("lower_log", _D), T.StructField("upper_log", _D),
    T.StructField("scored_at", _TS),
])

SITES_SCHEMA = T.StructType([
    T.StructField("region", _S), T.StructField("region_url", _S), T.StructField("state", _S),
    T.StructField("site_lat", _D), T.StructField("site_long", _D),
])


CLOSINGS_SCHEMA = T.StructType([
    T.StructField("post_id", _L), T.StructField("closed_at", _TS), T.StructField("reason", _S),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Raw scraped posts (Parquet) with the declared raw schema."""
    return spark.read.schema(POSTS_SCHEMA).parquet(path)


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw posts from header CSV with doubled quotes; fields may hold line breaks, outer white space is kept.

    A row that doesn't fit the schema ends the read instead of losing values.
    """
    return (spark.read.schema(POSTS_SCHEMA).option("header", True).option("multiLine", True)
            .option("escape", '"').option("mode", "FAILFAST").csv(path))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Delivered price-model scores."""
    return spark.read.schema(SCORES_SCHEMA).parquet(path)


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    """Directory of regional sites."""
    return spark.read.schema(SITES_SCHEMA).parquet(path)


def read_closings(spark: SparkSession, path: str) -> DataFrame:
    """Delivered closings of posts."""
    return spark.read.schema(CLOSINGS_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write a table as Parquet, replacing earlier output at ``path``, and return it as stored."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export a small, already bounded result (a ranked report) as one CSV file with header."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
