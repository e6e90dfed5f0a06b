import itertools

from lotwise.operators.leakage import _pairs, band_sweep, near_duplicate_matches

COLS = "id long, manufacturer string, model string, year int, odometer double, price double"


def brute(test, train, b, p):
    out = {}
    for t, r in itertools.product(test, train):
        if t[1:4] == r[1:4] and abs(t[4] - r[4]) <= b and abs(t[5] - r[5]) / max(t[5], r[5], 1) <= p:
            out[t[0]] = out.get(t[0], 0) + 1
    return out


def test_band_join_matches_brute_force(spark):
    test = [(1, "ford", "f", 2015, 1000.0, 10000.0), (2, "ford", None, 2015, 1500.0, 10000.0),
            (3, None, "x", 2010, 999.0, 500.0), (4, "kia", "rio", 2012, 5000.0, 7000.0)]
    train = [(10, "ford", "f", 2015, 1500.0, 10500.0), (11, "ford", "f", 2015, 1501.0, 10000.0),
             (12, "ford", None, 2015, 1000.0, 9500.0), (13, None, "x", 2010, 1499.0, 525.0),
             (14, None, "x", 2010, 1499.0, 525.0), (15, "kia", "rio", 2012, 5000.0, 7400.0),
             (16, "ford", "f", 2015, 500.0, 10000.0)]
    t, r = spark.createDataFrame(test, COLS), spark.createDataFrame(train, COLS)
    for b, p in ((250.0, 0.02), (500.0, 0.05), (1000.0, 0.10)):
        got = {x["id"]: x["matches"] for x in near_duplicate_matches(t, r, b, p).collect()}
        assert got == brute(test, train, b, p)
    sweep = {x["odometer_band"]: x["contaminated"] for x in band_sweep(t, r).collect()}
    assert sweep == {b: len(brute(test, train, b, p)) for b, p in ((250.0, 0.02), (500.0, 0.05), (1000.0, 0.10))}


def test_dense_cell_forms_pairs_of_similar_prices_only(spark):
    # one popular car with almost the same mileage everywhere
    rows = [(i, "ford", "f", 2015, 50_000.0 + i % 7, 500.0 * 1.011 ** i) for i in range(400)]
    test, train = rows[::4], [r for r in rows if r[0] % 4]
    t, r = spark.createDataFrame(test, COLS), spark.createDataFrame(train, COLS)
    assert _pairs(t, r, 500.0, 0.05).count() < len(test) * len(train) / 10
    got = {x["id"]: x["matches"] for x in near_duplicate_matches(t, r).collect()}
    assert got == brute(test, train, 500.0, 0.05)
