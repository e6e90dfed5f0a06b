"""Raw versus cleaned populations: retention by category and band, missingness shift, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.binning import band_labels, right_closed_label
from lotwise.functions.stats import count_if
from lotwise.operators.clean import CLEAN_COLUMNS, parse_posts

RETENTION_COLUMNS = ("manufacturer", "state", "condition", "title_status", "type")
PRICE_BAND_EDGES = (float("-inf"), 0, 499, 5000, 10000, 20000, 50000, 150000, float("inf"))
YEAR_BAND_EDGES = (float("-inf"), 1969, 1990, 2000, 2010, 2015, 2020, 2022, float("inf"))


def _value_counts(df: DataFrame, columns, name: str) -> DataFrame:
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    return (long.filter(F.col("value").isNotNull()).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias(name)))


def retention_by_category(raw: DataFrame, cleaned: DataFrame, columns=RETENTION_COLUMNS) -> DataFrame:
    """Raw and cleaned counts per value, retention and share drift in points."""
    raw_counts = _value_counts(parse_posts(raw), columns, "raw_rows")
    clean_counts = _value_counts(cleaned, columns, "clean_rows")
    both = raw_counts.join(clean_counts, ["column_name", "value"], "full").select(
        "column_name", "value", F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
        F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"))
    # one row per (column, value): the totals window runs on the small aggregate
    per_col = Window.partitionBy("column_name")
    raw_share = 100.0 * F.col("raw_rows") / F.nullif(F.sum("raw_rows").over(per_col), F.lit(0))
    clean_share = 100.0 * F.col("clean_rows") / F.nullif(F.sum("clean_rows").over(per_col), F.lit(0))
    return both.select(
        "column_name", "value", F.col("raw_rows").cast("long"), F.col("clean_rows").cast("long"),
        F.when(F.col("raw_rows") > 0, 100.0 * F.col("clean_rows") / F.col("raw_rows")).alias("retention_pct"),
        raw_share.alias("raw_share"), clean_share.alias("clean_share"),
        (clean_share - raw_share).alias("drift_pp"))


def largest_segment_drift(retention: DataFrame) -> DataFrame:
    """The (column, value) whose share moved most; ties by column then value."""
    w = Window.orderBy(F.desc(F.abs("drift_pp")), "column_name", "value")
    return (retention.filter(F.col("drift_pp").isNotNull()).withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") == 1).select("column_name", "value", "drift_pp"))


def retention_by_band(raw: DataFrame, cleaned: DataFrame, price_edges=PRICE_BAND_EDGES,
                      year_edges=YEAR_BAND_EDGES) -> DataFrame:
    """Raw and cleaned counts per right-closed numeric band of price and year; all bands kept."""
    spark = raw.sparkSession
    measures = (("price", price_edges), ("year", year_edges))

    def banded(df):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), right_closed_label(m, e, band_labels(e)).alias("band"))
            for m, e in measures]))).filter(F.col("band").isNotNull())

    raw_c = banded(parse_posts(raw)).groupBy("measure", "band").agg(F.count(F.lit(1)).alias("raw_rows"))
    clean_c = banded(cleaned).groupBy("measure", "band").agg(F.count(F.lit(1)).alias("clean_rows"))
    spine = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(b).alias("band"), F.lit(i).alias("band_no"))
        for m, e in measures for i, b in enumerate(band_labels(e))])))
    out = spine.join(raw_c, ["measure", "band"], "left").join(clean_c, ["measure", "band"], "left")
    return out.select(
        "measure", "band", F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        F.when(F.col("raw_rows") > 0, 100.0 * F.coalesce("clean_rows", F.lit(0)) / F.col("raw_rows"))
        .alias("retention_pct"))


def missingness_shift(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Percent missing per shared column in raw and cleaned listings, and the shift in points."""
    cols = [c for c in CLEAN_COLUMNS if c in raw.columns and c in cleaned.columns]

    def pct(df, name):
        agg = df.agg(F.count(F.lit(1)).alias("_n"), *[count_if(F.col(c).isNull()).alias(c) for c in cols])
        return agg.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.when(F.col("_n") > 0, 100.0 * F.col(f"`{c}`") / F.col("_n")).alias(name)) for c in cols])))

    both = pct(raw, "raw_missing_pct").join(pct(cleaned, "clean_missing_pct"), "column_name")
    return both.select("column_name", "raw_missing_pct", "clean_missing_pct",
                       (F.col("clean_missing_pct") - F.col("raw_missing_pct")).alias("shift_pp"))
