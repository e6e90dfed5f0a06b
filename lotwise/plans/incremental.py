"""Incremental jobs over a data folder: streaming daily counts and the batch-merged listing table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans import inputs
from lotwise.session import new_work_dir
from lotwise.sources import table_path
from lotwise.streaming.daily_counts import run_daily_post_counts
from lotwise.streaming.price_profile import add_days, price_profile
from lotwise.streaming.underpriced_alerts import run_underpriced_alerts
from lotwise.streaming.upsert import run_upsert


def streaming_daily_post_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts and median kept price per UTC posting day and state, computed as a stream."""
    return run_daily_post_counts(spark, table_path(data_dir, "vehicle_posts"), out_dir or new_work_dir(spark, "daily-post-counts"))


def incremental_listing_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               batch_days: float = 7.0) -> DataFrame:
    """The cleaned listing table maintained batch by batch in scrape-time order."""
    return run_upsert(spark, inputs.posts(spark, data_dir), out_dir or new_work_dir(spark, "listing-upsert"),
                      batch_days)


def streaming_underpriced_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts priced below the lower band of a delivered model score, found as posts and scores stream in."""
    return run_underpriced_alerts(spark, table_path(data_dir, "vehicle_posts"), table_path(data_dir, "price_scores"),
                                  out_dir or new_work_dir(spark, "underpriced-alerts"))


def rolling_price_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Price quantiles per manufacturer over the last seven days of every day, from stored daily summaries.

    Pass an earlier run's ``out_dir`` to add only the days since.
    """
    out = out_dir or new_work_dir(spark, "price-profile")
    add_days(inputs.posts(spark, data_dir), out, until)
    return price_profile(spark, out)
