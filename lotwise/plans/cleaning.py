"""Cleaning-stage reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import clean as cl
from lotwise.operators import features as ft
from lotwise.plans import inputs
from lotwise.session import new_work_dir
from lotwise.sources import read_posts_csv, table_path, write_table


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings: parsed, rule-filtered, deduplicated by VIN then fingerprint."""
    return clean_listings_job(spark, data_dir)


def clean_listings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the tables ``cleaned_listings`` and ``cleaning_funnel`` below ``out_dir``, replacing earlier ones.

    Returns the cleaned listings as stored.  Without ``out_dir`` they go to a
    new folder under the shared ``spark.checkpoint.dir``.
    """
    out = out_dir or new_work_dir(spark, "clean-listings")
    stored = write_table(inputs.cleaned(spark, data_dir), f"{out}/cleaned_listings")
    write_table(cleaning_funnel(spark, data_dir), f"{out}/cleaning_funnel")
    return stored


def import_posts_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Write posts delivered as CSV files to the table ``vehicle_posts`` below ``out_dir``; returns it as stored.

    Without ``out_dir`` it goes to a new folder under the shared ``spark.checkpoint.dir``.
    """
    return write_table(read_posts_csv(spark, csv_path), table_path(out_dir or new_work_dir(spark, "imported-posts"), "vehicle_posts"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and removed by each cleaning stage."""
    return cl.cleaning_funnel(inputs.posts(spark, data_dir))


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features (age, mileage per year, logs, cylinders) per cleaned listing."""
    return ft.listing_features(inputs.cleaned(spark, data_dir))


def description_keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim mention, distinct equipment count and log text length per cleaned listing."""
    return ft.description_keyword_features(inputs.cleaned(spark, data_dir))
