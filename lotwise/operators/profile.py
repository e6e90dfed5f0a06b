"""Profiles of the raw posts: missing values, numeric describe, top values, before/after.

Each profile is one aggregation pass over the table; per-column results are
produced by un-pivoting the one-row aggregate, never by one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.stats import count_if, quantiles, sample_std
from lotwise.operators.clean import CLEAN_COLUMNS, parse_posts

DESCRIBE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
DESCRIBE_LEVEL_NAMES = ("p01", "p05", "p25", "p50", "p75", "p95", "p99")
RAW_NUMERIC_COLUMNS = ("price", "year", "odometer")
TOP_VALUE_COLUMNS = (
    "manufacturer", "condition", "cylinders", "fuel", "title_status", "transmission", "drive",
    "size", "type", "paint_color",
)


def missing_summary(df: DataFrame, columns=None) -> DataFrame:
    """Null count and percent (rounded half-up to 2 places) per column."""
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = agg.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing_count")) for c in cols])))
    return rows.select(
        "column_name", "missing_count",
        F.when(F.col("_rows") > 0, F.round(100.0 * F.col("missing_count") / F.col("_rows"), 2))
        .alias("missing_pct"),
    )


def _describe_struct(c: str, levels, level_names):
    q = quantiles(c, levels)
    return [
        F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"), sample_std(c).alias(f"{c}__std"),
        F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"),
        q.alias(f"{c}__q"),
    ]


def numeric_describe(df: DataFrame, columns, levels=DESCRIBE_LEVELS, level_names=DESCRIBE_LEVEL_NAMES) -> DataFrame:
    """count, mean, sample std, min, percentiles (linear), max per column; one pass."""
    exprs = []
    for c in columns:
        exprs += _describe_struct(c, levels, level_names)
    agg = df.agg(*exprs)
    structs = []
    for c in columns:
        fields = [F.lit(c).alias("column_name"), F.col(f"{c}__count").cast("long").alias("count"),
                  F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                  F.col(f"{c}__min").alias("min")]
        fields += [F.col(f"{c}__q")[i].alias(n) for i, n in enumerate(level_names)]
        fields.append(F.col(f"{c}__max").alias("max"))
        structs.append(F.struct(*fields))
    return agg.select(F.inline(F.array(*structs)))


def raw_numeric_describe(raw: DataFrame) -> DataFrame:
    """Describe of price, year and odometer as parsed by the cleaning job, over all raw rows."""
    return numeric_describe(parse_posts(raw), RAW_NUMERIC_COLUMNS)


def top_values(df: DataFrame, columns=TOP_VALUE_COLUMNS, k: int = 15) -> DataFrame:
    """The k most frequent values (null included) per column; ties by value, null first."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc_nulls_first("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int"), "value", "rows"))


BEFORE_AFTER_STATS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def before_after_describe(raw: DataFrame, cleaned: DataFrame, columns=RAW_NUMERIC_COLUMNS) -> DataFrame:
    """Describe of raw (parsed) versus cleaned columns, plus null counts of every cleaned column."""
    levels, names = (0.25, 0.5, 0.75), ("p25", "p50", "p75")

    def long_form(frame, value_name):
        d = numeric_describe(frame, columns, levels, names)
        return d.select("column_name", F.inline(F.array(*[
            F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias(value_name))
            for s in BEFORE_AFTER_STATS])))

    before = long_form(parse_posts(raw), "before_value")
    after = long_form(cleaned, "after_value")
    stats = before.join(after, ["column_name", "stat"], "full")
    nulls = missing_summary(cleaned, [c for c in CLEAN_COLUMNS if c in cleaned.columns]).select(
        "column_name", F.lit("nulls").alias("stat"), F.lit(None).cast("double").alias("before_value"),
        F.col("missing_count").cast("double").alias("after_value"))
    return stats.unionByName(nulls)
