import math

from pyspark.sql import functions as F

from lotwise.operators.encode import (
    FeaturePreprocessor, apply_frequency, apply_medians, apply_target_mapping, fit_frequency, fit_medians,
    fit_target_mapping, fit_vocabulary, one_hot_long, oof_target_encode,
)


def test_oof_target_encoding_matches_brute_force(spark):
    rows = [(1, "a", 1.0, 0), (2, "a", 2.0, 1), (3, "a", 4.0, 2), (4, "b", 8.0, 0), (5, "b", 16.0, 1),
            (6, None, 3.0, 2)]
    df = spark.createDataFrame(rows, "id long, cat string, y double, fold int")
    got = {r["id"]: r["te"] for r in oof_target_encode(df, "cat", "y", "fold", 2.0).collect()}
    g = sum(r[2] for r in rows) / len(rows)
    for i, c, _, f in rows:
        key = c or "missing"
        others = [r[2] for r in rows if (r[1] or "missing") == key and r[3] != f]
        want = (sum(others) + 2.0 * g) / (len(others) + 2.0) if others else g
        assert math.isclose(got[i], want)


def test_mapping_unseen_gets_global_mean(spark):
    train = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "cat string, y double")
    test = spark.createDataFrame([(1, "a"), (2, "c")], "id long, cat string")
    mapping, g = fit_target_mapping(train, "cat", "y", 0.0)
    got = {r["id"]: r["te"] for r in apply_target_mapping(test, "cat", mapping, g).collect()}
    assert got == {1: 2.0, 2: 3.0}


def test_frequency_encoding(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "cat string")
    test = spark.createDataFrame([(1, "a"), (2, "z"), (3, None)], "id long, cat string")
    got = {r["id"]: r["freq"] for r in apply_frequency(test, "cat", fit_frequency(train, "cat")).collect()}
    assert got == {1: 2 / 3, 2: 0.0, 3: 0.0}


def test_one_hot_drops_first_level_and_zeroes_unseen(spark):
    train = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "id long, c string")
    vocab = fit_vocabulary(train, ["c"])
    assert vocab == {"c": ["b", "missing"]}
    other = spark.createDataFrame([(9, "zz"), (8, "b")], "id long, c string")
    got = {(r["id"], r["level"]): r["value"] for r in one_hot_long(other, vocab).collect()}
    assert got == {(9, "b"): 0, (9, "missing"): 0, (8, "b"): 1, (8, "missing"): 0}


def test_median_imputation_flags(spark):
    train = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    df = spark.createDataFrame([(1, None), (2, 7.0)], "id long, x double")
    got = {r["id"]: (r["x"], r["x_missing"]) for r in apply_medians(df, fit_medians(train, ["x"]), ["x"]).collect()}
    assert got == {1: (2.0, 1), 2: (7.0, 0)}


def test_preprocessor_aligns_columns(spark):
    rows = [(i, 1.0 * (i % 7), "m%d" % (i % 4), ["good", "fair", None][i % 3], math.log1p(1000 + i))
            for i in range(60)]
    df = spark.createDataFrame(rows, "id long, age double, model string, condition string, label double")
    pre = FeaturePreprocessor(numeric_cols=("age",), low_card_cols=("condition",), high_card_col="model")
    tr = pre.fit_transform_train(df)
    te = pre.transform(spark.createDataFrame([(99, None, "unseen", "salvage", 7.0)], df.schema))
    assert tr.count() == 60 and te.count() == 1
    row = te.select("features", "age_missing", "model_te").first()
    assert row["age_missing"] == 1 and len(row["features"]) == len(pre.feature_names)


def test_one_hot_takes_a_column_of_thousands_of_levels(spark):
    df = spark.range(3000).selectExpr("id", "concat('v', id) AS c")
    vocab = fit_vocabulary(df, ["c"])
    assert len(vocab["c"]) == 2999
    ones = one_hot_long(df.where("id < 3"), vocab).where("value = 1")
    assert {(r["id"], r["level"]) for r in ones.collect()} == {(1, "v1"), (2, "v2")}
