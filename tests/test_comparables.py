"""Comparable listings against a comparison of all pairs, in one group and in cells."""

import random
from statistics import median

import numpy as np
import pytest

from lotwise.operators.comparables import OrderedRuns, value_by_comparables


def test_nth_smallest_of_several_runs():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 20, 200) * 2.5
    starts = rng.integers(0, 90, (2, 50)) + np.array([[0], [100]])
    stops = starts + rng.integers(1, 10, (2, 50))
    for n in (0, 1):
        got = OrderedRuns(values).nth(starts, stops, np.full(50, n))
        assert got.tolist() == [np.sort(np.concatenate([values[a:b] for a, b in zip(s, e)]))[n] for s, e in zip(starts.T, stops.T)]


def listings():
    rng = random.Random(2)
    rows = [(i, "ford", rng.choice(["f-150", "f-150", "focus"]), rng.randint(2000, 2012), float(rng.choice([20000, 40000, 40001]) + 7000 * rng.randint(0, 20)),
             float(500 * rng.randint(2, 40))) for i in range(400)]
    odd = [("ford", None, 2005, 50000.0, 9000.0), ("ford", " \t", 2005, 50000.0, 9000.0), (None, "f-150", 2005, 50000.0, 9000.0), ("ford", "lone", 2005, 50000.0, 9000.0),
           ("ford", "f-150", None, 50000.0, 9000.0), ("ford", "twin", 2001, 0.5, 3000.0), ("ford", "twin", 2002, 20000.5, 5000.0)]
    return rows + [(1000 + i, *r) for i, r in enumerate(odd)]


def plain(rows):
    out = {}
    for i, make, model, year, miles, price in rows:
        usable = make and model and model.strip() and year
        near = [r[5] for r in rows if usable and r[0] != i and r[1:3] == (make, model) and r[3] and abs(r[3] - year) <= 1 and abs(r[4] - miles) <= 20000]
        m = median(near) if near else None
        out[i] = (len(near), m, None if m is None else pytest.approx(100 * (m - price) / m))
    return out


@pytest.mark.parametrize("dense_rows", [200_000, 50])
def test_medians_match_all_pairs(spark, dense_rows):
    df = spark.createDataFrame(listings(), "id long, manufacturer string, model string, year int, odometer double, price double")
    got = {r.id: (r.comparables, r.market_price, r.below_market_pct) for r in value_by_comparables(df, dense_rows=dense_rows).collect()}
    assert got == plain(listings())


def test_no_listings(spark):
    df = spark.createDataFrame([], "id long, manufacturer string, model string, year int, odometer double, price double")
    assert value_by_comparables(df).count() == 0
