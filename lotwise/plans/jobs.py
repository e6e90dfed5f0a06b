"""Whole jobs: training, suspicious-listing report, interval calibration and the EDA fan-out.

Each job takes (spark, data_dir, out_dir=None), writes its side tables below
``out_dir`` (default: a fresh folder under the shared ``spark.checkpoint.dir``)
and returns its headline table.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import anomaly as an
from lotwise.operators import boosting as bo
from lotwise.operators import evaluate as ev
from lotwise.operators import intervals as iv
from lotwise.operators import market as mk
from lotwise.operators import models as mo
from lotwise.operators import split as sp
from lotwise.operators.explain import explain_predictions
from lotwise.operators.forest import fit_forest
from lotwise.operators.price_scorer import PriceScorer
from lotwise.operators.quantiles import median_by
from lotwise.plans import inputs
from lotwise.session import cut_lineage, new_work_dir
from lotwise.sources import export_csv, write_table

REPORT_COLUMNS = (
    "slice", "id", "manufacturer", "model", "year", "age", "odometer", "condition", "title_status", "state",
    "price", "predicted_price", "residual_pct", "residual_z", "if_score", "priority",
)


def _out(spark, out_dir, name):
    return out_dir or new_work_dir(spark, name)


# training ----------------------------------------------------------------------------------

def _split_model_table(spark, data_dir):
    df = mo.with_label(inputs.model_table_checkpointed(spark, data_dir, inputs.MODEL_COLUMNS))
    return sp.stratified_split(df).persist(StorageLevel.MEMORY_AND_DISK)


def train_price_models_job(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Split, encode, fit linear / forest / boosted on train, compare on validation, refit the
    best family on train + validation and measure it once on test.

    Returns (metrics, gain importance of the boosted model); writes the split
    assignment, the importance, every model and the encoders of both fits below ``out_dir``.
    """
    out = _out(spark, out_dir, "train-price-models")
    s = _split_model_table(spark, data_dir)
    write_table(s.select("id", "stratum", "split"), f"{out}/split_assignment")
    train, val, test = (s.filter(F.col("split") == x) for x in ("train", "validation", "test"))
    pre, tr, va = mo.preprocess_pair(train, val)
    pre.save(f"{out}/encoders_train")
    fitters = {"linear": mo.fit_linear, "forest": fit_forest, "boosted": bo.fit_rounds}
    metrics, scores, fitted = [], {}, {}
    for name, fit in fitters.items():
        fitted[name] = fit(tr)
        _save_model(fitted[name], f"{out}/train_{name}")
        # the errors are needed now and in the result: listings are priced once
        m = cut_lineage(ev.dollar_metrics(mo.predict(fitted[name], va)).select(F.lit(name).alias("model"), F.lit("validation").alias("stage"), "*"))
        metrics.append(m)
        scores[name] = m.first()["rmse"]
    best = min(scores, key=lambda k: (scores[k], k))
    pre_f, tr_f, te_f = mo.preprocess_pair(train.unionByName(val), test)
    final = fitters[best](tr_f)
    pre_f.save(f"{out}/encoders")
    _save_model(final, f"{out}/model_{best}")
    metrics.append(ev.dollar_metrics(mo.predict(final, te_f)).select(
        F.lit(best).alias("model"), F.lit("test").alias("stage"), "*"))
    result = metrics[0]
    for m in metrics[1:]:
        result = result.unionByName(m)
    boosted, names = (final, pre_f.feature_names) if best == "boosted" else (fitted["boosted"], pre.feature_names)
    importance = write_table(mo.gain_importance(boosted, names), f"{out}/gain_importance")
    return result.select("model", "stage", "rows", "rmse", "mae", "mape", "r2"), importance


def _save_model(model, path: str) -> None:
    if isinstance(model, bo.BoostedRounds):
        model.save(path)
    else:
        model.write().overwrite().save(path)


def train_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics of three model families and test metrics of the chosen one."""
    return train_price_models_job(spark, data_dir)[0]


def gain_importance(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    """Gain share per feature of the boosted model refitted on train + validation."""
    s = _split_model_table(spark, data_dir)
    pre, tr, _ = mo.preprocess_pair(s.filter(F.col("split") != "test"), s.filter(F.col("split") == "test"))
    return mo.gain_importance(bo.fit_rounds(tr), pre.feature_names, top_n)


# scoring of new posts ------------------------------------------------------------------------

def new_post_price_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           cutoff: dt.datetime = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Fit and store encoders and price model on listings scraped before ``cutoff``; load them and price the others."""
    path = f"{_out(spark, out_dir, 'price-scorer')}/scorer"
    listings = cut_lineage(inputs.model_table(spark, data_dir, with_arrival=True))
    # a post without a time of arrival is no earlier one
    earlier = F.coalesce(F.col("arrived") < F.lit(cutoff), F.lit(False))
    PriceScorer.fit(listings.where(earlier)).save(path)
    return PriceScorer.load(spark, path).score(listings.where(~earlier).drop("price"))


# anomaly report ------------------------------------------------------------------------------

def _structural_scores(features: DataFrame) -> DataFrame:
    return an.isolation_forest_scores(features.select("id", *an.STRUCTURAL_COLUMNS)).select("id", "if_score", "if_flag")


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest structural outlier score and top-1% flag per cleaned listing."""
    return _structural_scores(inputs.model_table_checkpointed(spark, data_dir, ("id", *an.STRUCTURAL_COLUMNS)))


def suspicious_listing_tiers(feats: DataFrame) -> DataFrame:
    """Every listing of the model table with out-of-fold prediction, residual z, forest score and priority."""
    oof = mo.oof_predictions(feats)
    rows = feats.join(oof, "id").withColumn("residual_log", F.log1p("price") - F.col("pred_log"))
    z = an.robust_z(cut_lineage(rows))
    scored = z.join(_structural_scores(feats), "id")
    tiers = an.priority_tiers(an.add_predicted_price(scored), structural=F.col("if_flag"))
    return tiers.persist(StorageLevel.MEMORY_AND_DISK)


def ranked_slices(tiers: DataFrame, per_slice: int = 10) -> DataFrame:
    """Top underpriced and overpriced non-normal rows by abs(z), and top structural-only rows by score."""
    non_normal = tiers.filter(F.col("priority") != "normal")
    under = non_normal.filter(F.col("direction") == "underpriced").orderBy(F.desc(F.abs("residual_z")), "id") \
                      .limit(per_slice).withColumn("slice", F.lit("underpriced"))
    over = non_normal.filter(F.col("direction") == "overpriced").orderBy(F.desc(F.abs("residual_z")), "id") \
                     .limit(per_slice).withColumn("slice", F.lit("overpriced"))
    struct = tiers.filter(F.col("priority") == "structural only").orderBy(F.desc("if_score"), "id") \
                  .limit(per_slice).withColumn("slice", F.lit("structural only"))
    return under.unionByName(over).unionByName(struct).select(*REPORT_COLUMNS)


def suspicious_listing_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, listings: DataFrame | None = None):
    """Ranked export of the most suspicious listings (one CSV) and the tier count table.

    ``listings`` is the model table of ``data_dir``, if the caller has it already.
    """
    out = _out(spark, out_dir, "suspicious-listings")
    tiers = suspicious_listing_tiers(listings or inputs.model_table_checkpointed(spark, data_dir, (*inputs.MODEL_COLUMNS, "state")))
    report = ranked_slices(tiers).persist()
    export_csv(report, f"{out}/suspicious_listings_csv")
    counts = an.tier_counts(tiers)
    write_table(counts, f"{out}/tier_counts")
    return report, counts


def suspicious_listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 30 ranked suspicious listings (underpriced, overpriced, structural only)."""
    return suspicious_listing_report_job(spark, data_dir)[0]


def listing_note():
    """A one-sentence explanation of why a ranked listing is suspicious."""
    price = F.format_number("price", 0)
    pred = F.format_number("predicted_price", 0)
    pct = F.format_number(F.abs("residual_pct"), 1)
    z = F.format_number("residual_z", 1)
    car = F.concat_ws(" ", F.col("year").cast("string"), "manufacturer", "model")
    priced = F.format_string("%s listed at $%s is %s%% %s the predicted $%s (robust z %s)", car, price, pct,
                             F.when(F.col("residual_pct") < 0, "below").otherwise("above"), pred, z)
    odd = F.format_string("%s has an unusual age/mileage profile (%s years, %s miles; outlier score %s)", car,
                          F.col("age").cast("string"), F.format_number("odometer", 0),
                          F.format_number("if_score", 3))
    flag = F.when(F.col("priority").startswith("HIGH") | F.col("priority").contains("structural"),
                  F.lit("; its age/mileage profile is also unusual")).otherwise(F.lit(""))
    return F.when(F.col("slice") == "structural only", odd).otherwise(F.concat(priced, flag))


def listing_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked suspicious listings with a short human-readable note each.

    The note ends with the column that moves the listing's price estimate most,
    by a model fitted on all other listings.
    """
    listings = inputs.model_table_checkpointed(spark, data_dir, (*inputs.MODEL_COLUMNS, "state"))
    report = cut_lineage(suspicious_listing_report_job(spark, data_dir, listings=listings)[0])
    scorer = PriceScorer.fit(listings.join(report.select("id"), "id", "left_anti"), bo.BoostingRules(rate=0.1, max_depth=4, patience=10), node_means=True)
    pre = scorer.encoders
    encoded = pre.transform(listings.join(report.select("id").distinct(), "id", "left_semi"))
    main = explain_predictions(scorer.model, encoded, pre.source_columns, pre.feature_sources).where("rank = 1").select("id", "feature", "contribution")
    change = F.round(100 * F.expm1("contribution")).cast("long")
    reason = F.format_string("; its %s moves the estimate most (%s%s%%)", F.replace("feature", F.lit("_"), F.lit(" ")), F.when(change > 0, "+").otherwise(""), change)
    return report.join(main, "id").select("slice", "id", "priority", F.concat(listing_note(), reason).alias("note"))


# intervals ---------------------------------------------------------------------------------

def _interval_rows(spark, data_dir):
    s = _split_model_table(spark, data_dir)
    train = sp.calibration_carve(s.filter(F.col("split") == "train"))
    fit_rows = train.filter(F.col("role") == "fit")
    calib = train.filter(F.col("role") == "calib").withColumn("role", F.lit("calib"))
    test = s.filter(F.col("split") == "test").withColumn("role", F.lit("test"))
    predict_rows = calib.unionByName(test, allowMissingColumns=True)
    return fit_rows, predict_rows, s


def quantile_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncalibrated 5% / 50% / 95% log-price bands for calibration and test rows."""
    fit_rows, predict_rows, _ = _interval_rows(spark, data_dir)
    return mo.quantile_bands(fit_rows, predict_rows)


def price_band_quantile_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """5% / 50% / 95% bands of log price from models boosted on the quantile loss, for calibration and test rows."""
    fit_rows, predict_rows, _ = _interval_rows(spark, data_dir)
    _, fitted, asked = mo.preprocess_pair(mo.with_label(fit_rows), predict_rows)
    return bo.quantile_loss_bands(fitted, cut_lineage(asked.select("id", "features")))


def interval_prediction_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit quantile bands, calibrate them (standard and Mondrian), report test coverage and width."""
    out = _out(spark, out_dir, "price-intervals")
    fit_rows, predict_rows, _ = _interval_rows(spark, data_dir)
    bands = mo.quantile_bands(fit_rows, predict_rows)
    rows = (predict_rows.select("id", "role", "price", "age").join(bands, "id")
            .withColumn("y", F.log1p("price")).persist(StorageLevel.MEMORY_AND_DISK))
    calib, test = rows.filter(F.col("role") == "calib"), rows.filter(F.col("role") == "test")
    standard = iv.calibrate_global(test, iv.global_correction(calib))
    levels = iv.MONDRIAN_SCHEMES["q5"]
    edges = iv.mid_edges(calib, levels)
    mondrian = iv.calibrate_mondrian(test, edges, iv.bin_corrections(calib, edges, len(levels)), len(levels))
    raw = test.withColumn("cal_lower_log", F.col("lower_log")).withColumn("cal_upper_log", F.col("upper_log"))
    per_listing = None
    for variant, frame in (("raw", raw), ("standard", standard), ("mondrian", mondrian)):
        f = frame.select("id", "price", "age", F.lit(variant).alias("variant"),
                         F.expm1("cal_lower_log").alias("lower_price"), F.expm1("cal_upper_log").alias("upper_price"))
        per_listing = f if per_listing is None else per_listing.unionByName(f)
    write_table(per_listing, f"{out}/test_intervals", partition_by=["variant"])
    stored = spark.read.parquet(f"{out}/test_intervals")
    write_table(stored.filter(F.col("variant") == "standard").transform(ev.coverage_by_segment),
                f"{out}/coverage_by_segment")
    stored = stored.withColumn("width", F.col("upper_price") - F.col("lower_price"))
    return stored.groupBy("variant").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.col("price").between(F.col("lower_price"), F.col("upper_price")).cast("double")).alias("coverage"),
    ).join(median_by(stored, "variant", "width"), "variant")


# EDA fan-out -------------------------------------------------------------------------------

MARKET_TABLES = {
    "price_skewness": mk.price_skewness,
    "depreciation_milestones": mk.depreciation_milestones,
    "depreciation_curve": mk.depreciation_curve,
    "odometer_price_bins": mk.odometer_price_bins,
    "price_box_by_type_condition": mk.price_box_by_type_condition,
    "manufacturer_median_price": mk.manufacturer_median_price,
    "state_median_spread": mk.state_median_spread,
    "numeric_correlation_matrix": mk.numeric_correlation_matrix,
    "price_value_heaping": mk.price_value_heaping,
    "vin_condition_confound": mk.vin_condition_confound,
    "age_odometer_median_grid": mk.age_odometer_median_grid,
    "missingness_cooccurrence": mk.missingness_cooccurrence,
    "model_cardinality_bands": mk.model_cardinality_bands,
    "date_span_and_drive_share": mk.date_span_and_drive_share,
    "cheapest_top_manufacturer": mk.cheapest_top_manufacturer,
    "price_histogram": mk.price_histogram,
    "naive_price_baselines": mk.naive_price_baselines,
}


def market_eda_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All market tables from one cached model table; each is written below ``out_dir``.

    Returns one row per table: its name, row count and location.
    """
    out = _out(spark, out_dir, "market-eda")
    feats = inputs.model_table(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    for name, build in MARKET_TABLES.items():
        path = f"{out}/{name}"
        write_table(build(feats), path)
        written.append((name, path))
    feats.unpersist()
    parts = [spark.read.parquet(p).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                                       F.lit(p).alias("path")) for n, p in written]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
