"""Price models on log price, out-of-fold predictions and gain importance.

The linear model is MLlib's; boosted trees (``boosting``) and the forest (``forest``) are
grown in tasks on top of one.  Fitted models score rows with ``transform``.
Folds share one cached input frame and are fitted at the same time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.operators.boosting import BoostingRules, fit_rounds
from lotwise.operators.encode import FeaturePreprocessor
from lotwise.operators.split import kfold_assignment
from lotwise.session import cut_lineage, side_by_side


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting settings: up to ``max_rounds`` rounds, ended by ``patience`` rounds without a lower loss on a carve-out."""

    max_rounds: int = 3000
    step_size: float = 0.1
    max_depth: int = 4
    min_rows_per_leaf: int = 30
    subsample: float = 0.8
    feature_fraction: float = 0.8
    carve_share: float = 0.1
    patience: int = 50
    loss: str = "squared"
    seed: int = C.RANDOM_SEED


def with_label(df: DataFrame, target: str = "log") -> DataFrame:
    """Adds ``label``: ln(1 + price) for the log target, price for the raw target."""
    return df.withColumn("label", F.log1p("price") if target == "log" else F.col("price").cast("double"))


def fit_linear(train: DataFrame, features_col: str = "features"):
    """Ordinary least squares (normal equations when well-posed)."""
    return LinearRegression(featuresCol=features_col, labelCol="label", predictionCol="pred",
                            regParam=0.0, elasticNetParam=0.0, standardization=True).fit(train)


def fit_boosted(train: DataFrame, params: BoostingParams = BoostingParams(), features_col: str = "features",
                key: str = "id", linear_base: bool = True):
    """Gradient-boosted trees stopped early on a hash-chosen carve-out of ``train``.

    With ``linear_base`` the boosting starts from a least-squares fit on the
    non-carved rows; otherwise from a constant.  ``params.loss`` is 'squared' or 'absolute'.
    """
    rules = BoostingRules(params.step_size, params.max_depth, params.min_rows_per_leaf, params.max_rounds, params.patience, params.carve_share,
                          params.seed, params.subsample, params.feature_fraction)
    return fit_rounds(train, rules, {"squared": None, "absolute": 0.5}[params.loss], features_col, key, linear_base)


def rounds_used(model) -> int:
    return int(model.getNumTrees)


def predict(model, df: DataFrame, out: str = "pred_log") -> DataFrame:
    return model.transform(df).withColumnRenamed("pred", out)


def gain_importance(model, feature_names, top_n: int = 15) -> DataFrame:
    """Share of total split gain per feature (percent), top ``top_n`` by share."""
    spark = SparkSession.getActiveSession()
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    rows = sorted(((feature_names[i], 100.0 * float(v) / total) for i, v in enumerate(imp)),
                  key=lambda r: (-r[1], r[0]))
    ranked = [(i + 1, f, g) for i, (f, g) in enumerate(rows[:top_n])]
    return spark.createDataFrame(ranked, "rank int, feature string, gain_pct double")


def preprocess_pair(train: DataFrame, other: DataFrame, method: str = "target", numeric_cols=None,
                    fold_col: str | None = None):
    """Fit a preprocessor on ``train`` (out-of-fold encoding there) and apply it to ``other``."""
    pre = FeaturePreprocessor(method=method, numeric_cols=tuple(numeric_cols or C.NUMERIC_FEATURES))
    # model fitting reads the encoded training rows once per pass: store them once
    tr = cut_lineage(pre.fit_transform_train(train, fold_col))
    return pre, tr, pre.transform(other)


def oof_predictions(df: DataFrame, k: int = 5, params: BoostingParams = BoostingParams(),
                    seed: int = C.RANDOM_SEED, method: str = "target") -> DataFrame:
    """Out-of-fold log-price predictions: fold f is scored by a model (and preprocessor) fitted on the rest.

    Returns id, fold, pred_log, one row per input row.
    """
    data = kfold_assignment(with_label(df), k, seed).persist()

    def held_out(f: int) -> DataFrame:
        train, held = data.filter(F.col("fold") != f), data.filter(F.col("fold") == f)
        _, tr, te = preprocess_pair(train, held, method)
        return predict(fit_boosted(tr, params), te).select("id", "fold", "pred_log")

    parts = side_by_side(partial(held_out, f) for f in range(k))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quantile_bands(fit_rows: DataFrame, predict_rows: DataFrame, lower_q: float = 0.05, upper_q: float = 0.95,
                   n_bins: int = 10, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Conditional lower/median/upper log-price bands.

    A boosted squared-loss model gives the conditional centre.  The fit rows'
    residuals are then cut into deciles of the predicted centre, and each band
    adds the ``lower_q``, 0.5 and ``upper_q`` residual quantiles of its decile,
    so both the median and the band width follow the price level.  Quantiles
    are approximate (``percentile_approx``, partial aggregation per decile), so
    no decile is ever collected into one task.
    """
    _, tr, te = preprocess_pair(with_label(fit_rows), with_label(predict_rows))
    model = fit_boosted(tr, params)
    # read twice below: listings are priced once
    fit_pred = cut_lineage(predict(model, tr, "centre_log").select("centre_log", (F.col("label") - F.col("centre_log")).alias("_res")))
    edges = fit_pred.agg(F.percentile_approx("centre_log", F.array(*[F.lit(i / n_bins) for i in range(1, n_bins)]),
                                             F.lit(10000)).alias("_edges"))

    def binned(df):
        k = "_qb_key"
        j = df.withColumn(k, F.lit(1)).join(F.broadcast(edges.withColumn(k, F.lit(1))), k).drop(k)
        return j.withColumn("_bin", F.size(F.filter("_edges", lambda e: F.col("centre_log") >= e))).drop("_edges")

    res_q = binned(fit_pred).groupBy("_bin").agg(
        F.percentile_approx("_res", F.array(F.lit(lower_q), F.lit(0.5), F.lit(upper_q)), F.lit(10000)).alias("_rq"))
    pred = binned(predict(model, te, "centre_log"))
    # one row per decile bin
    out = pred.join(F.broadcast(res_q), "_bin", "left")
    lo = F.col("centre_log") + F.coalesce(F.col("_rq")[0], F.lit(0.0))
    mid = F.col("centre_log") + F.coalesce(F.col("_rq")[1], F.lit(0.0))
    hi = F.col("centre_log") + F.coalesce(F.col("_rq")[2], F.lit(0.0))
    three = F.array_sort(F.array(lo, mid, hi))
    return out.select("id", three[0].alias("lower_log"), three[1].alias("median_log"), three[2].alias("upper_log"))
