import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.operators.quantiles import exact_quantiles, median_by


@pytest.mark.parametrize("kind", ["continuous", "ties", "few values"])
def test_quantiles_equal_numpy_when_brackets_have_to_shrink(spark, kind):
    rng = np.random.default_rng(5)
    values = {"continuous": rng.normal(size=60_000), "ties": np.round(rng.normal(size=60_000), 2),
              "few values": rng.integers(0, 3, 60_000).astype(float)}[kind]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    levels = (0.0, 0.05, 0.5, 0.901, 1.0)
    got = exact_quantiles(df, {str(q): (F.col("x"), q) for q in levels}, rows_at_once=20_000)
    assert np.allclose([got[str(q)] for q in levels], np.quantile(values, levels), rtol=0, atol=1e-9)


def test_tiny_and_empty_inputs(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, y double")
    assert exact_quantiles(df, {"x": (F.col("x"), 0.5), "y": (F.col("y"), 0.5)}) == {"x": 1.5, "y": None}
    assert exact_quantiles(df.where("x > 5"), {"x": (F.col("x"), 0.5)}) == {"x": None}
    groups = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("b", None)], "g string, v double")
    assert {tuple(r) for r in median_by(groups, "g", "v").collect()} == {("a", 2.5), ("b", None)}
