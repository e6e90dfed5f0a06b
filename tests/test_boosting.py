"""Boosting with patience and quantile loss, and the stored price scorer."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from lotwise.operators.trees import Bins, TreeRules, Trees, _reaching, grow_tree


@pytest.fixture(scope="module")
def waves(spark):
    """A label that a straight line can't follow, with noise that grows with x."""
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 6, 1500)
    y = np.sin(2 * x) + rng.standard_normal(1500) * (0.1 + 0.1 * x)
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id long, x double, label double")
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(df).persist()


def test_rows_end_where_the_splits_lead_them():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (400, 3)).astype(float)
    x[::50, 1] = np.nan
    bins, grown = Bins([np.arange(1.0, 6)] * 3), []
    for depth in (0, 1, 4, 3):
        binned = bins.of(x)
        grown.append(grow_tree(binned, bins.packed(binned), rng.standard_normal(400), np.ones(400), bins, TreeRules(depth, 5), rng)[0])
    trees = Trees.joined(grown, 3)
    ends = np.repeat(trees.roots[None], 400, axis=0)
    for i, row in enumerate(x):
        for j in range(4):
            while trees.nodes[ends[i, j], 0] >= 0:
                feature, threshold, left, right = trees.nodes[ends[i, j], :4]
                ends[i, j] = left if row[int(feature)] < threshold else right
    assert np.array_equal(np.stack(list(trees.leaves(x)), axis=1), ends)
    assert np.allclose(trees.predict(x), trees.nodes[ends, 4].sum(axis=1))
    assert list(Trees.joined([], 3).predict(x)) == [0.0] * 400


def test_rows_are_counted_by_few_cells():
    """All indicators of a category, and features that go together, are one cell of a row, and sums stay exact."""
    rng = np.random.default_rng(4)
    kind, x = rng.integers(0, 20, 6000), rng.integers(0, 6, 6000)
    features = np.column_stack([x, x > 3, *(kind == i for i in range(1, 20))]).astype(float)
    bins = Bins([np.arange(1.0, 6), *[np.array([1.0])] * 20])
    binned = bins.of(features)
    packed = bins.packed(binned)
    assert len(packed) <= 4 and sum(len(own.features) for own in packed) == 21
    slot, target = rng.integers(0, 3, 6000), rng.integers(-9, 9, 6000).astype(float)
    got = _reaching(packed, np.arange(6000), slot, None, target, 3, bins.size)
    for i in range(3):
        reach = (binned[:, bins.feature] >= bins.nth) & (slot == i)[:, None]
        assert np.array_equal(got[i], [reach.sum(axis=0), target @ reach])


def cars(n, first_id=0, model=None):
    """Listings made up for the test, worth less with age and miles."""
    rng = random.Random(first_id)
    rows = []
    for i in range(n):
        age, miles, kind = rng.randint(1, 20), rng.randint(1, 200) * 1000.0, rng.choice(["a", "b", None])
        price = 30000 * math.exp(-0.1 * age - miles / 4e5) * (1.5 if kind == "a" else 1)
        rows.append((first_id + i, price, float(age) if i % 7 else None, miles, miles / age, math.log1p(miles), None, 0, 1, 3.0, "ford", model or kind, "good" if i % 3 else None))
    return rows
