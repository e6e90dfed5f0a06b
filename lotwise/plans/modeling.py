"""Splits, encoders and price models over a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.operators import boosting as bo
from lotwise.operators import encode as en
from lotwise.operators import evaluate as ev
from lotwise.operators import explain
from lotwise.operators import models as mo
from lotwise.operators import split as sp
from lotwise.operators.forest import fit_forest
from lotwise.operators.market import price_segment
from lotwise.plans import inputs
from lotwise.session import cut_lineage, side_by_side


def _holdout(spark, data_dir):
    """Model table with ``is_train`` (id mod 5 not 0) and label ln(1 + price)."""
    return sp.id_mod_holdout(mo.with_label(inputs.model_table_checkpointed(spark, data_dir, inputs.MODEL_COLUMNS)))


# splits --------------------------------------------------------------------------------------

def stratified_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test (60/20/20) stratified by price decile."""
    return sp.stratified_split(inputs.cleaned(spark, data_dir).select("id", "price")).select("id", "stratum", "split")


def calibration_carve(spark: SparkSession, data_dir: str) -> DataFrame:
    """20% calibration rows carved from the training split."""
    s = sp.stratified_split(inputs.cleaned(spark, data_dir).select("id", "price"))
    return sp.calibration_carve(s.filter(F.col("split") == "train")).select("id", "role")


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds of equal size (within one row)."""
    return sp.kfold_assignment(inputs.cleaned(spark, data_dir).select("id")).select("id", "fold")


def deterministic_row_sample(spark: SparkSession, data_dir: str, n: int = 40000, salt: str = "42") -> DataFrame:
    """Reproducible sample of n cleaned listings in MD5 order."""
    return sp.deterministic_sample(inputs.cleaned(spark, data_dir).select("id", "price", "odometer"), n, salt)


# encoders ------------------------------------------------------------------------------------

def train_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-median imputation with missing flags, and 'missing' for null categories."""
    df = _holdout(spark, data_dir)
    med = en.fit_medians(df.filter("is_train"))
    out = en.fill_missing_categories(en.apply_medians(df, med))
    cols = ["id"]
    for c in en.IMPUTE_NUMERIC:
        cols += [c, f"{c}_missing"]
    return out.select(*cols, *en.IMPUTE_CATEGORICAL)


def oof_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold smoothed target encoding of model names on training rows."""
    train = _holdout(spark, data_dir).filter("is_train").withColumn("fold", sp.id_fold())
    return en.oof_target_encode(train, "model", "label", "fold", 20.0, "model_te").select("id", "model_te")


def target_encoding_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-training target mapping applied to held-out rows; unseen names get the global mean."""
    df = _holdout(spark, data_dir)
    mapping, g = en.fit_target_mapping(df.filter("is_train"), "model", "label", 20.0)
    return en.apply_target_mapping(df.filter(~F.col("is_train")), "model", mapping, g, "model_te") \
             .select("id", "model_te")


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each model name among training rows, for every cleaned row."""
    df = _holdout(spark, data_dir)
    mapping = en.fit_frequency(df.filter("is_train"), "model")
    return en.apply_frequency(df, "model", mapping, "model_freq").select("id", "model_freq")


def one_hot_train_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot indicators from the training vocabulary (first level dropped)."""
    df = _holdout(spark, data_dir)
    vocab = en.fit_vocabulary(df.filter("is_train"), C.LOW_CARD_FEATURES)
    return en.one_hot_long(df, vocab)


def feature_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessed feature vectors: training rows encoded out-of-fold, held-out rows by the fitted state."""
    df = _holdout(spark, data_dir)
    pre = en.FeaturePreprocessor(method="target")
    tr = pre.fit_transform_train(df.filter("is_train"))
    te = pre.transform(df.filter(~F.col("is_train")))
    cols = ["id", "is_train", *pre.feature_names, "features"]
    return tr.select(*cols).unionByName(te.select(*cols))


# models ----------------------------------------------------------------------------------

def _fit_on_holdout(spark, data_dir, method="target"):
    df = _holdout(spark, data_dir)
    return mo.preprocess_pair(df.filter("is_train"), df.filter(~F.col("is_train")), method)


def linear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear regression of log price; predictions for held-out rows."""
    _, tr, te = _fit_on_holdout(spark, data_dir)
    return mo.predict(mo.fit_linear(tr), te).select("id", "pred_log")


def forest_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of log price (300 trees, depth up to 20) on top of a linear fit; held-out predictions."""
    _, tr, te = _fit_on_holdout(spark, data_dir)
    return mo.predict(fit_forest(tr), te).select("id", "pred_log")


def boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on log price with early stopping; held-out predictions and rounds used."""
    _, tr, te = _fit_on_holdout(spark, data_dir)
    model = bo.fit_rounds(tr)
    return mo.predict(model, te).select("id", "pred_log", F.lit(model.rounds_used).cast("int").alias("rounds_used"))


def gradient_boosting_rounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss on the carve-out after each round of the boosted price model, and the round that it keeps."""
    df = _holdout(spark, data_dir)
    _, tr, _ = mo.preprocess_pair(df.filter("is_train"), df.filter(~F.col("is_train")))
    return bo.rounds_report(spark, bo.fit_rounds(tr))


def explained_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each column of a held-out listing adds to or takes from the boosted model's average prediction."""
    pre, tr, te = _fit_on_holdout(spark, data_dir)
    return explain.explain_predictions(bo.fit_rounds(tr, node_means=True), te, pre.source_columns, pre.feature_sources)


def oof_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold log-price prediction for every cleaned listing."""
    return mo.oof_predictions(inputs.model_table_checkpointed(spark, data_dir))


def in_sample_vs_oof_residual_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual std of a model scored on its own training rows versus out-of-fold."""
    df = mo.with_label(inputs.model_table_checkpointed(spark, data_dir))
    pre = en.FeaturePreprocessor(method="target")
    tr = cut_lineage(pre.fit_transform_train(df))
    model, oof = side_by_side([partial(mo.fit_boosted, tr), partial(mo.oof_predictions, df)])
    in_sample = mo.predict(model, tr).select("id", "label", "pred_log")
    oof = oof.join(df.select("id", "label"), "id")
    def spread(frame, kind):
        return frame.agg(F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"),
                         F.stddev_pop(F.col("label") - F.col("pred_log")).alias("residual_std"))
    return spread(in_sample, "in_sample").unionByName(spread(oof, "oof"))


def log_vs_raw_target_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model on log price versus raw price, dollar errors on held-out rows."""
    base = inputs.model_table_checkpointed(spark, data_dir)

    def errors(target: str) -> DataFrame:
        df = sp.id_mod_holdout(mo.with_label(base, target))
        _, tr, te = mo.preprocess_pair(df.filter("is_train"), df.filter(~F.col("is_train")))
        pred = mo.predict(mo.fit_boosted(tr), te)
        dollars = F.greatest(F.col("pred_log"), F.lit(0.0)) if target == "raw" else F.expm1("pred_log")
        m = ev.dollar_metrics(pred.withColumn("pred_dollars", dollars), pred_dollars="pred_dollars")
        return m.select(F.lit(target).alias("target"), "rmse", "mae", "mape", "r2")

    log, raw = side_by_side(partial(errors, target) for target in ("log", "raw"))
    return log.unionByName(raw)


def age_year_collinearity_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear coefficients with age alone versus age and model year together."""
    from pyspark.ml.feature import VectorAssembler
    df = _holdout(spark, data_dir).filter(F.col("age").isNotNull() & F.col("year").isNotNull())
    out = None
    for variant, feats in (("age_only", ["age", "odometer"]), ("age_and_year", ["age", "year", "odometer"])):
        va = VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="skip")
        data = va.transform(df.withColumn("year", F.col("year").cast("double")))
        model = mo.fit_linear(data.filter("is_train"))
        pred = mo.predict(model, data.filter(~F.col("is_train")))
        rmse = ev.dollar_metrics(pred).select("rmse")
        coefs = spark.createDataFrame([(variant, f, float(c)) for f, c in zip(feats, model.coefficients)],
                                      "variant string, feature string, coefficient double")
        k = "_k"
        v = coefs.withColumn(k, F.lit(1)).join(F.broadcast(rmse.withColumn(k, F.lit(1))), k) \
                 .select("variant", "feature", "coefficient", F.col("rmse").alias("test_rmse"))
        out = v if out is None else out.unionByName(v)
    return out


def _split_table(spark, data_dir):
    df = mo.with_label(inputs.model_table_checkpointed(spark, data_dir))
    return sp.stratified_split(df)


def encoding_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target versus frequency versus no encoding of model names; boosted model on validation."""
    s = _split_table(spark, data_dir).persist()
    out = None
    for method in ("target", "frequency", "none"):
        _, tr, va = mo.preprocess_pair(s.filter(F.col("split") == "train"), s.filter(F.col("split") == "validation"),
                                       method)
        m = ev.dollar_metrics(mo.predict(mo.fit_boosted(tr), va)).select(
            F.lit(method).alias("method"), "rmse", "mae", "mape", "r2")
        out = m if out is None else out.unionByName(m)
    return out


def description_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model with and without text features; test errors overall and by price segment."""
    s = _split_table(spark, data_dir).persist()
    train, test = s.filter(F.col("split") != "test"), s.filter(F.col("split") == "test")

    def errors(variant: str, numeric: tuple) -> DataFrame:
        pre, tr, te = mo.preprocess_pair(train, test, "target", numeric)
        model = mo.fit_boosted(tr)
        pred = ev.with_dollar_error(mo.predict(model, te))
        text_gain = None
        if variant == "with_text":
            imp = model.featureImportances.toArray()
            names = pre.feature_names
            text_gain = 100.0 * sum(float(imp[i]) for i, n in enumerate(names) if n in C.TEXT_FEATURES) / (
                float(imp.sum()) or 1.0)
        long = pred.select("err", "price", F.explode(F.array(F.lit("all"), price_segment())).alias("segment")) \
                   .filter(F.col("segment").isNotNull())
        m = long.groupBy("segment").agg(
            F.count(F.lit(1)).alias("rows"), F.avg(F.abs("err")).alias("mae"),
            (100.0 * F.avg(F.when(F.col("price") > 0, F.abs(F.col("err")) / F.col("price")))).alias("mape"))
        return m.select(F.lit(variant).alias("variant"), "segment", "rows", "mae", "mape",
                        F.lit(text_gain).cast("double").alias("text_gain_pct"))

    others = tuple(c for c in C.NUMERIC_FEATURES if c not in C.TEXT_FEATURES)
    with_text, without = side_by_side([partial(errors, "with_text", C.NUMERIC_FEATURES), partial(errors, "without_text", others)])
    return with_text.unionByName(without)
