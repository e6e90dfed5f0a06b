"""Rolling price profile per manufacturer, kept up to date day by day.

Each day's posts are read once and summarised per manufacturer: their number and
a mergeable quantile sketch of their prices.  The profile of a day merges the
stored summaries of its window, so adding days reads no old posts.

Every step writes its summaries and profiles to folders named for its last day,
and then adds that day to the progress table.  A step that stopped half-way isn't in
that table; it is done again and overwrites its folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.functions.parse import is_missing_or_blank, norm_text, parse_decimal, utc_date
from lotwise.sources import write_table

WINDOW_DAYS = 7
# Items that a sketch keeps; errors in rank stay well under 1 %.
SKETCH_SIZE = 1000
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
_PROFILE = "day date, manufacturer string, posts long, " + ", ".join(f"{q} double" for q in QUANTILES)


def daily_summaries(posts: DataFrame) -> DataFrame:
    """``day, manufacturer, posts, prices`` (a sketch) of raw posts, repeated deliveries counted once."""
    rows = posts.select("id", utc_date("scraped_at").alias("day"), norm_text("manufacturer").alias("manufacturer"), parse_decimal("price").alias("price"))
    usable = F.col("price").between(C.PRICE_MIN, C.PRICE_MAX) & ~is_missing_or_blank("manufacturer") & F.col("day").isNotNull()
    return (rows.where(usable).dropDuplicates(["id"]).groupBy("day", "manufacturer")
            .agg(F.count(F.lit(1)).alias("posts"), F.expr(f"kll_sketch_agg_double(price, {SKETCH_SIZE})").alias("prices")))


def window_profiles(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Profiles of the days from ``first`` to ``last``, each over its ``WINDOW_DAYS``."""
    begin = F.greatest(F.col("day"), F.lit(first))
    end = F.least(F.date_add("day", WINDOW_DAYS - 1), F.lit(last))
    reached = summaries.where(F.col("day").between(first - dt.timedelta(days=WINDOW_DAYS - 1), last)).withColumn("day", F.explode(F.sequence(begin, end)))
    merged = reached.groupBy("day", "manufacturer").agg(F.sum("posts").alias("posts"), F.expr("kll_merge_agg_double(prices)").alias("prices"))
    levels = ", ".join(f"{q}D" for q in QUANTILES.values())
    return merged.withColumn("q", F.expr(f"kll_sketch_get_quantile_double(prices, array({levels}))")).select(
        "day", "manufacturer", "posts", *[F.get("q", F.lit(i)).alias(name) for i, name in enumerate(QUANTILES)])


def _steps(spark: SparkSession, out_dir: str) -> list[dt.date]:
    """Last days of the finished steps, in order."""
    try:
        return sorted(r["last"] for r in spark.read.schema("last date").parquet(f"{out_dir}/progress").collect())
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return []
        raise


def add_days(posts: DataFrame, out_dir: str, until: dt.date | None = None) -> None:
    """Add the days after the last one that ``out_dir`` has, up to ``until`` or the last day of ``posts``.

    A day must be delivered in full before it is added: later posts of it are not read.
    """
    spark = posts.sparkSession
    steps = _steps(spark, out_dir)
    scraped = F.col("scraped_at")
    if steps:
        posts = posts.where(scraped >= F.lit(_midnight(steps[-1] + dt.timedelta(days=1))))
    if until:
        posts = posts.where(scraped < F.lit(_midnight(until + dt.timedelta(days=1))))
    span = posts.agg(F.min(utc_date("scraped_at")).alias("first"), F.max(utc_date("scraped_at")).alias("last")).first()
    if span["last"] is None:
        return
    first, last = steps[-1] + dt.timedelta(days=1) if steps else span["first"], span["last"]
    write_table(daily_summaries(posts), f"{out_dir}/summaries/{last}")
    stored = spark.read.parquet(*[f"{out_dir}/summaries/{s}" for s in [*steps, last] if s >= first - dt.timedelta(days=WINDOW_DAYS - 1)])
    write_table(window_profiles(stored, first, last), f"{out_dir}/profiles/{last}")
    spark.createDataFrame([(last,)], "last date").coalesce(1).write.mode("append").parquet(f"{out_dir}/progress")


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def price_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """The profiles of all days added so far."""
    steps = _steps(spark, out_dir)
    return spark.read.schema(_PROFILE).parquet(*[f"{out_dir}/profiles/{s}" for s in steps]) if steps else spark.createDataFrame([], _PROFILE)
