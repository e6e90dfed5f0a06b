"""Incremental maintenance of the cleaned listing table as raw posts arrive in batches.

Posts are taken in batches of ``scraped_at`` (in time order).  Each batch is
parsed and rule-filtered, reduced to its first post per vehicle key, and
merged: a key already claimed by an earlier post is ignored.  The stored
state keeps every claimed key - including first posts later dropped for a
missing make - because such a post still hides later copies of the vehicle.
The result equals the cleaning job on the whole table for any batching.

Every batch writes only the posts that it adds, then appends one row to a progress
table; the state is what all recorded batches added.  A restart resumes after the last
recorded batch; a batch that was written but not recorded is simply written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.clean import (
    CLEAN_COLUMNS, DEFAULT_RULES, CleaningRules, dedup_groups, parse_posts, passing_rows,
)
from lotwise.sources import write_table

KEY_COLUMNS = ("vin_row", "k_vin", "k_make", "k_model", "k_price", "k_odometer")
UPSERT_COLUMNS = ("id", "price", "year", "manufacturer", "model", "odometer", "VIN", "posting_date")


def batch_first_posts(batch: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Key columns and the first post per key within one batch (before the core-column check)."""
    g = dedup_groups(passing_rows(parse_posts(batch, rules), rules))
    return g.select(*KEY_COLUMNS, *[F.col(f"first.{c}").alias(c) for c in ("scraped_at", *CLEAN_COLUMNS)])


def new_posts(state: DataFrame | None, batch: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """What a batch adds to the state: its first posts whose key no earlier post claimed."""
    fresh = batch_first_posts(batch, rules)
    if state is None:
        return fresh
    cond = [fresh[c].eqNullSafe(state[c]) for c in KEY_COLUMNS]
    return fresh.join(state.select(*KEY_COLUMNS), cond, "left_anti")


def listing_table(state: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The maintained cleaned listings: claimed first posts that pass the core-column check."""
    out = state
    for c in rules.core_columns:
        out = out.filter(F.col(c).isNotNull())
    return out


def batch_bounds(posts: DataFrame, batch_days: float = 1.0,
                 start: dt.datetime | None = None) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive [start, end) scraped_at ranges of ``batch_days`` covering all posts, or those from ``start`` on."""
    r = posts.agg(F.min("scraped_at").alias("lo"), F.max("scraped_at").alias("hi")).first()
    if r["lo"] is None:
        return []
    step = dt.timedelta(days=batch_days)
    bounds, start = [], start or r["lo"]
    while start <= r["hi"]:
        bounds.append((start, start + step))
        start += step
    return bounds


def _in_force(done: list) -> list:
    """The recorded batches, in order, without those whose interval a later one merged again."""
    kept: list = []
    for r in done:
        kept = [k for k in kept if k["start"] < r["start"]] + [r]
    return kept


def run_upsert(spark: SparkSession, posts: DataFrame, out_dir: str, batch_days: float = 1.0,
               rules: CleaningRules = DEFAULT_RULES, max_batches: int | None = None) -> DataFrame:
    """Merges the posts batch by batch and returns the table.

    A later run merges the last recorded interval again, on the state from
    before it, so posts that arrived there after the stop are not lost; the
    length of its batches may differ.

    ``max_batches`` stops after that many new batches (a controlled stop).
    """
    progress_dir = f"{out_dir}/merged_batches"
    done = []
    try:
        done = sorted(spark.read.parquet(progress_dir).collect(), key=lambda r: r["batch_no"])  # one row per batch
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    last = done[-1] if done else None
    merged = [f"{out_dir}/added/batch={r['batch_no']}" for r in _in_force(done)[:-1]]
    state = spark.read.parquet(*merged) if merged else None
    ran = -1 if last else 0  # the repeated interval is not a new batch
    for i, (lo, hi) in enumerate(batch_bounds(posts, batch_days, last and last["start"]), last["batch_no"] + 1 if last else 0):
        if max_batches is not None and ran >= max_batches:
            break
        batch = posts.filter((F.col("scraped_at") >= F.lit(lo)) & (F.col("scraped_at") < F.lit(hi)))
        merged.append(f"{out_dir}/added/batch={i}")
        write_table(new_posts(state, batch, rules), merged[-1])
        spark.createDataFrame([(i, lo, hi)], "batch_no int, start timestamp, `end` timestamp") \
             .write.mode("append").parquet(progress_dir)
        state = spark.read.parquet(*merged)
        ran += 1
    if state is None:
        return spark.createDataFrame([], batch_first_posts(posts).schema).select(*UPSERT_COLUMNS)
    return listing_table(state, rules).select(*UPSERT_COLUMNS)
