import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from lotwise.operators.models import (
    BoostingParams, fit_boosted, fit_linear, oof_predictions, predict, quantile_bands,
)


def linear_data(spark, n=300, seed=42):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        age, odo = float(rng.uniform(1, 20)), float(rng.uniform(1e3, 2e5))
        rows.append((i, age, odo, 10.5 - 0.05 * age - 2e-6 * odo + float(rng.normal(0, 0.05))))
    df = spark.createDataFrame(rows, "id long, age double, odometer double, label double")
    return VectorAssembler(inputCols=["age", "odometer"], outputCol="features").transform(df)


def test_linear_recovers_coefficients(spark):
    m = fit_linear(linear_data(spark))
    assert abs(m.coefficients[0] + 0.05) < 0.005 and abs(m.coefficients[1] + 2e-6) < 5e-7


def test_boosted_is_deterministic_and_stops_early(spark):
    df = linear_data(spark)
    params = BoostingParams(max_rounds=200)
    a = predict(fit_boosted(df, params), df).select("id", "pred_log").orderBy("id").collect()
    model = fit_boosted(df, params)
    b = predict(model, df).select("id", "pred_log").orderBy("id").collect()
    assert a == b and model.getNumTrees < 200


LISTING_SCHEMA = ("id long, price double, age int, odometer double, mileage_per_year double, log_odometer double, "
                  "cylinders_num double, desc_trim_luxury int, desc_equip_count int, desc_len_log double, "
                  "manufacturer string, model string, condition string, cylinders string, fuel string, "
                  "title_status string, transmission string, drive string, size string, type string, "
                  "paint_color string")


def listings(spark, n, seed=0, first_id=0):
    """Made-up cleaned listings with the model-table columns the preprocessor expects."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(first_id, first_id + n):
        age = int(rng.integers(1, 15))
        odo = float(rng.uniform(5e3, 2e5))
        price = float(round(math.exp(10.3 - 0.08 * age - 2e-6 * odo + rng.normal(0, 0.1))))
        rows.append((i, price, age, odo, odo / age, math.log1p(odo), 6.0, 0, 1, 4.0,
                     ["ford", "kia"][i % 2], f"m{i % 9}", None, "6 cylinders", "gas", "clean", "automatic",
                     "4wd", None, "sedan", "red"))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_oof_covers_each_row_once(spark):
    df = listings(spark, 400)
    oof = oof_predictions(df, params=BoostingParams(max_rounds=50)).toPandas()
    assert len(oof) == 400 and oof["id"].is_unique and oof["pred_log"].notna().all()
    resid = np.log1p(df.toPandas().set_index("id").loc[oof["id"], "price"].to_numpy()) - oof["pred_log"].to_numpy()
    assert resid.std() < 0.3
    assert F is not None


def test_quantile_bands_are_ordered_and_cover_held_out_rows(spark):
    fit_rows, held = listings(spark, 600, seed=1), listings(spark, 400, seed=2, first_id=10_000)
    bands = quantile_bands(fit_rows, held, params=BoostingParams(max_rounds=50)).toPandas()
    assert len(bands) == 400 and bands["id"].is_unique
    assert (bands["lower_log"] <= bands["median_log"]).all() and (bands["median_log"] <= bands["upper_log"]).all()
    y = np.log1p(held.toPandas().set_index("id").loc[bands["id"], "price"].to_numpy())
    inside = (y >= bands["lower_log"].to_numpy()) & (y <= bands["upper_log"].to_numpy())
    assert 0.75 <= inside.mean() <= 0.97
