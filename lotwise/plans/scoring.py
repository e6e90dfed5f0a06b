"""Evaluation of delivered price scores: metrics, conformal intervals, residual z, leakage.

Each function takes (spark, data_dir).  Delivered scores are deduplicated to
the current score per (post, model) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.operators import anomaly as an
from lotwise.operators import evaluate as ev
from lotwise.operators import intervals as iv
from lotwise.operators import leakage as lk
from lotwise.operators import split as sp
from lotwise.operators.ingest import latest_price_scores
from lotwise.operators.quantiles import median_by
from lotwise.operators.text_reports import keyword_flag
from lotwise.plans import inputs
from lotwise.session import cut_lineage

DEFAULT_MODEL = "gbm_v3"


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_price_scores(inputs.scores(spark, data_dir))


def scored_listings(spark: SparkSession, data_dir: str, model_name: str | None = DEFAULT_MODEL,
                    role: str | None = None) -> DataFrame:
    """Current scores (optionally of one model / role) joined to the model table on post id."""
    s = current_scores(spark, data_dir)
    if model_name is not None:
        s = s.filter(F.col("model_name") == model_name)
    if role is not None:
        s = s.filter(F.col("role") == role)
    feats = inputs.model_table(spark, data_dir)
    return s.withColumnRenamed("post_id", "id").join(feats, "id").withColumn("y", F.log1p("price"))


# model comparison ------------------------------------------------------------------------------

def price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar RMSE, MAE, MAPE and R-squared per delivered model on test listings."""
    rows = scored_listings(spark, data_dir, None, "test").filter(F.col("pred_log").isNotNull())
    return ev.dollar_metrics(rows, ["model_name"])


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and MAPE of the default model by price segment, age bucket and top manufacturers."""
    rows = scored_listings(spark, data_dir, DEFAULT_MODEL, "test").filter(F.col("pred_log").isNotNull())
    return ev.error_by_segment(rows)


# conformal intervals ---------------------------------------------------------------------------

def _band_rows(spark, data_dir, model_name=DEFAULT_MODEL):
    rows = scored_listings(spark, data_dir, model_name).filter(
        F.col("lower_log").isNotNull() & F.col("upper_log").isNotNull())
    rows = cut_lineage(rows.select("id", "role", "price", "age", "y", "lower_log", "upper_log"))
    return rows.filter(F.col("role") == "calib"), rows.filter(F.col("role") == "test")


def _calibrated_test(spark, data_dir, alpha=C.INTERVAL_ALPHA):
    calib, test = _band_rows(spark, data_dir)
    return iv.calibrate_global(test, iv.global_correction(calib, alpha))


def conformal_interval_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-conformal widening of delivered bands from calibration rows, applied to test rows."""
    return _calibrated_test(spark, data_dir).select("id", "cal_lower_log", "cal_upper_log", "lower_price",
                                                    "upper_price", "covered")


def mondrian_conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-midpoint-bin conformal widening (five bins); empty bins use the global correction."""
    calib, test = _band_rows(spark, data_dir)
    levels = iv.MONDRIAN_SCHEMES["q5"]
    edges = iv.mid_edges(calib, levels)
    corr = iv.bin_corrections(calib, edges, len(levels))
    return iv.calibrate_mondrian(test, edges, corr, len(levels)).select(
        "id", F.col("bin").cast("int"), "correction", "cal_lower_log", "cal_upper_log")


def mondrian_binning_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage by predicted and actual bin for 5-bin, 10-bin and tail-bin schemes."""
    calib, test = _band_rows(spark, data_dir)
    return iv.mondrian_scheme_coverage(calib, test)


def interval_coverage_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and median width of calibrated intervals overall, by price segment and age bucket."""
    return ev.coverage_by_segment(_calibrated_test(spark, data_dir))


def interval_width_trend(spark: SparkSession, data_dir: str, n_bins: int = 29) -> DataFrame:
    """Median calibrated width in equal price bins up to the 99th price percentile."""
    t = _calibrated_test(spark, data_dir).withColumn("width", F.col("upper_price") - F.col("lower_price"))
    from lotwise.operators.market import _attach
    from lotwise.functions.stats import quantile
    cap = t.agg(quantile("price", 0.99).alias("cap"))
    x, w = F.col("price"), F.col("cap") / n_bins
    raw_bin = F.ceil(x / w)
    b = F.when(x <= (raw_bin - 1) * w, raw_bin - 1).when(x > raw_bin * w, raw_bin + 1).otherwise(raw_bin)
    binned = _attach(t.select("price", "width"), cap).filter(x <= F.col("cap")) \
        .withColumn("bin", F.least(F.greatest(b, F.lit(1)), F.lit(n_bins)).cast("int"))
    stats = binned.groupBy("bin").agg(F.first("cap").alias("cap"), F.count(F.lit(1)).alias("rows"))
    return stats.join(median_by(binned, "bin", "width"), "bin").select(
        "bin", (F.col("bin") * F.col("cap") / n_bins).alias("bin_upper"), "rows", "median_width")


# residual z and tiers ---------------------------------------------------------------------------

def _residual_rows(spark, data_dir):
    rows = scored_listings(spark, data_dir, DEFAULT_MODEL).filter(F.col("pred_log").isNotNull())
    return an.robust_z(cut_lineage(rows.select(
        "id", "price", "pred_log", "mileage_per_year", "cylinders_num", (F.col("y") - F.col("pred_log")).alias("residual_log"))))


def residual_robust_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust residual z per listing from the delivered predictions."""
    return _residual_rows(spark, data_dir).select("id", "residual_log", "residual_z", "residual_flag", "direction")


def residual_z_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of residual_robust_z in 80 equal bins of z, clipped to 10 on either side."""
    return an.clipped_histogram(_residual_rows(spark, data_dir), "residual_z")


def _tiers(spark, data_dir):
    return an.priority_tiers(an.add_predicted_price(_residual_rows(spark, data_dir)))


def anomaly_priority_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority label per listing from residual strength and the structural flag."""
    return _tiers(spark, data_dir).select("id", "predicted_price", "residual_pct", "strong_resid",
                                          "moderate_resid", "priority")


def anomaly_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per priority label and overlap of the two signals."""
    return an.tier_counts(_tiers(spark, data_dir))


def residual_fat_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed versus normal-expected counts of large robust z."""
    return an.fat_tail(_residual_rows(spark, data_dir))


def residual_spread_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual spread overall and for cheap versus expensive listings."""
    return an.residual_spread_by_price(an.add_predicted_price(_residual_rows(spark, data_dir)))


def interval_exceedance_vs_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test listings outside calibrated 90% and 99% intervals against robust-z flags."""
    calib, test = _band_rows(spark, data_dir)
    c90 = iv.calibrate_global(test, iv.global_correction(calib, 0.10)).select("id", F.col("covered").alias("in90"))
    c99 = iv.calibrate_global(test, iv.global_correction(calib, 0.01)).select("id", F.col("covered").alias("in99"))
    z = residual_robust_z(spark, data_dir).select("id", "residual_flag")
    j = c90.join(c99, "id").join(z, "id")
    flag = F.coalesce(F.col("residual_flag"), F.lit(False))
    from lotwise.functions.stats import count_if
    return j.agg(F.count(F.lit(1)).alias("rows"), count_if(~F.col("in90")).alias("outside_90"),
                 count_if(~F.col("in99")).alias("outside_99"), count_if(flag).alias("mad_flagged"),
                 count_if(~F.col("in90") & flag).alias("outside_90_and_mad"),
                 count_if(~F.col("in99") & flag).alias("outside_99_and_mad"))


def missed_expensive_by_bin(spark: SparkSession, data_dir: str, expensive_above: float = 50000) -> DataFrame:
    """Misses above the calibrated upper bound among expensive test listings, per midpoint bin."""
    calib, test = _band_rows(spark, data_dir)
    levels = iv.MONDRIAN_SCHEMES["q5"]
    edges = iv.mid_edges(calib, levels)
    cal = iv.calibrate_mondrian(test, edges, iv.bin_corrections(calib, edges, len(levels)), len(levels))
    exp_ = cal.filter(F.col("price") > expensive_above).withColumn(
        "missed", F.col("y") > F.col("cal_upper_log")).withColumn(
        "mid", (F.col("lower_log") + F.col("upper_log")) / 2)
    from lotwise.functions.stats import count_if, median, quantiles
    stats = exp_.groupBy("bin").agg(
        F.count(F.lit(1)).alias("expensive_rows"), count_if(F.col("missed")).alias("missed"),
        quantiles(F.when(F.col("missed"), F.col("mid")), (0.25, 0.5, 0.75)).alias("q"),
        median(F.when(F.col("missed"), F.col("price"))).alias("price_p50"))
    spine = spark.range(len(levels) + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(stats, "bin", "left").select(
        "bin", F.coalesce("expensive_rows", F.lit(0)).cast("long").alias("expensive_rows"),
        F.coalesce("missed", F.lit(0)).cast("long").alias("missed"), F.col("q")[0].alias("mid_p25"),
        F.col("q")[1].alias("mid_p50"), F.col("q")[2].alias("mid_p75"), "price_p50")


def keyword_share_underpredicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword mention share among badly under-predicted expensive listings, expensive ones and all."""
    rows = keyword_flag(scored_listings(spark, data_dir, DEFAULT_MODEL, "test").filter(F.col("pred_log").isNotNull()))
    expensive = F.col("price") > 30000
    under = expensive & (F.expm1("pred_log") < 0.6 * F.col("price"))
    long = rows.select(F.col("keyword_flag").cast("double").alias("f"), F.explode(F.array(
        F.when(under, F.lit("underpredicted")), F.when(expensive, F.lit("expensive")), F.lit("all"))).alias("grp"))
    stats = long.filter(F.col("grp").isNotNull()).groupBy("grp").agg(F.count(F.lit(1)).alias("rows"),
                                                                      F.avg("f").alias("keyword_share"))
    spine = spark.range(1).select(F.explode(F.array(F.lit("underpredicted"), F.lit("expensive"), F.lit("all")))
                                  .alias("grp"))
    return spine.join(stats, "grp", "left").select("grp", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                                                   "keyword_share")


# leakage ---------------------------------------------------------------------------------------

def _id_holdout(spark, data_dir):
    c = sp.id_mod_holdout(inputs.cleaned(spark, data_dir))
    return c.filter(~F.col("is_train")), c.filter("is_train")


def split_leakage_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out listings with a near-duplicate training listing, and how many."""
    test, train = _id_holdout(spark, data_dir)
    return lk.near_duplicate_matches(test, train)


def leakage_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination under three odometer / price tolerances."""
    test, train = _id_holdout(spark, data_dir)
    return lk.band_sweep(test, train)


def contamination_metric_gate(spark: SparkSession, data_dir: str, max_share_pct: float = 1.0,
                              max_change_pct: float = 2.0) -> DataFrame:
    """Errors of the default model on contaminated versus clean test rows, with a pass/fail gate."""
    rows = scored_listings(spark, data_dir, DEFAULT_MODEL, "test").filter(F.col("pred_log").isNotNull())
    others = inputs.cleaned(spark, data_dir).join(rows.select("id"), "id", "left_anti")
    hits = lk.near_duplicate_matches(rows, others).select("id", F.lit(True).alias("contaminated"))
    tagged = rows.join(hits, "id", "left").withColumn("contaminated", F.coalesce("contaminated", F.lit(False)))
    d = ev.with_dollar_error(tagged).select("err", "price", F.explode(F.array(
        F.lit("all"), F.when(F.col("contaminated"), "contaminated").otherwise("clean"))).alias("subset"))
    m = d.groupBy("subset").agg(*ev.metric_exprs())
    spine = spark.range(1).select(F.explode(F.array(F.lit("all"), F.lit("contaminated"), F.lit("clean")))
                                  .alias("subset"))
    m = spine.join(m, "subset", "left")
    three_rows = Window.partitionBy(F.lit(1))

    def of(subset: str, measure: str):
        return F.max(F.when(F.col("subset") == subset, F.col(measure))).over(three_rows)

    change = 100.0 * (F.col("rmse") / of("all", "rmse") - 1)
    clean_change = 100.0 * (of("clean", "rmse") / of("all", "rmse") - 1)
    share = 100.0 * F.coalesce(of("contaminated", "rows"), F.lit(0)) / of("all", "rows")
    passed = F.coalesce((share < max_share_pct) & (F.abs(clean_change) < max_change_pct), F.lit(False))
    return m.select("subset", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "rmse", "mae", "mape", "r2",
                    change.alias("rmse_change_pct"), passed.alias("passed"))
