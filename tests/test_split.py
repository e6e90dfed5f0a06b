import hashlib

from pyspark.sql import functions as F

from lotwise.operators.split import (
    calibration_carve, deterministic_sample, kfold_assignment, stratified_split,
)


def frame(spark, n=1000):
    # made-up prices with heavy ties, so some decile edges repeat
    rows = [(i, float(1000 + (i * 37) % 50 * 100 if i % 3 else 5000)) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "id long, price double")


def test_split_quotas_disjoint_and_stable(spark):
    df = frame(spark)
    s = stratified_split(df).toPandas()
    assert len(s) == 1000 and s["id"].is_unique
    for _, g in s.groupby("stratum"):
        n = len(g)
        n_test = (g["split"] == "test").sum()
        assert abs(n_test - 0.2 * n) <= 1
        assert abs((g["split"] == "validation").sum() - 0.25 * (n - n_test)) <= 1
    again = stratified_split(df.repartition(7)).toPandas()
    assert set(s[s.split == "test"].id) == set(again[again.split == "test"].id)
    other_val = stratified_split(df, val_share=0.5).toPandas()
    assert set(s[s.split == "test"].id) == set(other_val[other_val.split == "test"].id)


def test_lowest_stratum_holds_minimum(spark):
    s = stratified_split(frame(spark)).toPandas()
    assert s.loc[s["id"].isin([3]), "stratum"].iloc[0] >= 0
    assert s["stratum"].min() == 0


def test_kfold_sizes(spark):
    f = kfold_assignment(frame(spark, 1003)).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in f)
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1 and sum(sizes) == 1003


def test_calibration_carve_count(spark):
    c = calibration_carve(frame(spark, 501)).filter(F.col("role") == "calib").count()
    assert abs(c - 0.2 * 501) <= 1


def test_sample_is_first_n_by_md5(spark):
    got = sorted(r["id"] for r in deterministic_sample(frame(spark), 50, "42").collect())
    want = sorted(sorted(range(1, 1001), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())[:50])
    assert got == want
    assert deterministic_sample(frame(spark, 10), 50).count() == 10


def test_chained_ranks_keep_a_flat_plan(spark, capsys):
    # split, then carve, then folds: each step ranks the output of the previous one
    df = spark.range(3000).withColumn("price", ((F.col("id") * 37) % 1000 + 1).cast("double"))
    s = stratified_split(df)
    carved = calibration_carve(s.filter(F.col("split") == "train"))
    folds = kfold_assignment(carved)
    capsys.readouterr()
    folds.explain()
    plan = capsys.readouterr().out
    # each rank is read back from its checkpoint, so scans do not multiply with the chain length
    assert plan.count("Scan") + plan.count("Range") <= 8
    n_train = s.filter(F.col("split") == "train").count()
    got = folds.groupBy("role").count().collect()
    assert sum(r["count"] for r in got) == n_train
    assert {r["role"]: r["count"] for r in got}["calib"] == round(0.2 * n_train)
