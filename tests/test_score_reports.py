"""Reports on delivered scores against plain pandas computations on the same scores and listings."""

import numpy as np
import pandas as pd
import pytest

from frames import mismatches
from lotwise.plans import inputs, scoring

PRICE_SEGMENTS = {"<5k": (0, 5000), "5-10k": (5000, 10000), "10-20k": (10000, 20000), "20-50k": (20000, 50000), "50-150k": (50000, 150000)}
AGES = {"0-3": (0, 3), "4-6": (3, 6), "7-10": (6, 10), "11-15": (10, 15), "16+": (15, 60)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scored(request, spark, data_root):
    """The folder, and current scores of the default model with their listings."""
    folder = f"{data_root}/{request.param}"
    scores = scoring.current_scores(spark, folder).toPandas()
    rows = scores[scores.model_name == "gbm_v3"].merge(inputs.model_table(spark, folder).toPandas(), left_on="post_id", right_on="id")
    return folder, rows.assign(y=np.log1p(rows.price), pred=np.expm1(rows.pred_log))


def same(spark, name, folder, rows):
    got = getattr(scoring, name)(spark, folder).toPandas()
    assert mismatches(got, pd.DataFrame(rows, columns=got.columns)) == []


def correction(scores, alpha=0.1):
    return np.quantile(scores, min(1, (1 - alpha) * (1 + 1 / len(scores))))


def bands(rows, alpha=0.1):
    """Calibration rows with their scores ``s``, and test rows with the calibrated dollar band."""
    rows = rows.dropna(subset=["lower_log", "upper_log"])
    rows = rows.assign(mid=(rows.lower_log + rows.upper_log) / 2, s=np.maximum(rows.lower_log - rows.y, rows.y - rows.upper_log))
    calib, test = rows[rows.role == "calib"], rows[rows.role == "test"]
    q = correction(calib.s, alpha)
    low, high = np.expm1(test.lower_log - q), np.expm1(test.upper_log + q)
    return calib, test.assign(width=high - low, covered=(test.price >= low) & (test.price <= high))


def between(values, limits):
    return (values > limits[0]) & (values <= limits[1])


def test_errors_by_segment(spark, scored):
    folder, rows = scored
    test = rows[(rows.role == "test") & rows.pred_log.notna()]
    error, out = (test.price - test.pred).abs(), []
    makes = sorted(test.manufacturer.value_counts().items(), key=lambda x: (-x[1], x[0]))[:10]
    masks = [("price", s, between(test.price, x)) for s, x in PRICE_SEGMENTS.items()] + [("age", s, between(test.age, x)) for s, x in AGES.items()]
    for kind, segment, mask in masks + [("manufacturer", m, test.manufacturer == m) for m, _ in makes]:
        out.append((kind, segment, mask.sum(), error[mask].mean(), (100 * error[mask] / test.price[mask]).mean()))
    same(spark, "error_by_segment", folder, out)


def test_coverage_and_width(spark, scored):
    folder, rows = scored
    _, test = bands(rows)
    masks = [("all", "all", test.price > 0)] + [("price", s, between(test.price, x)) for s, x in PRICE_SEGMENTS.items()] + [("age", s, between(test.age, x)) for s, x in AGES.items()]
    same(spark, "interval_coverage_by_segment", folder, [(k, s, m.sum(), test.covered[m].mean(), test.width[m].median()) for k, s, m in masks if m.any()])
    step = test.price.quantile(0.99) / 29
    out = []
    for b in range(1, 30):
        own = test.width[between(test.price, ((b - 1) * step, b * step))]
        if len(own):
            out.append((b, b * step, len(own), own.median()))
    same(spark, "interval_width_trend", folder, out)


def test_corrections_per_bin(spark, scored):
    folder, rows = scored
    calib, test = bands(rows)
    out = []
    for scheme, levels in (("q5", [0.2, 0.4, 0.6, 0.8]), ("q10", np.arange(1, 10) / 10), ("tail", [0.05, 0.2, 0.8, 0.95])):
        edges = np.quantile(calib.mid, levels)
        own = np.searchsorted(edges, calib.mid, "right")
        q = np.array([correction(calib.s[own == b]) if (own == b).any() else 0.0 for b in range(len(edges) + 1)])
        predicted = np.searchsorted(edges, test.mid, "right")
        covered = (test.y >= test.lower_log - q[predicted]) & (test.y <= test.upper_log + q[predicted])
        for by, bins in (("predicted", predicted), ("actual", np.searchsorted(edges, test.y, "right"))):
            out += [(scheme, by, b, (bins == b).sum(), covered[bins == b].mean()) for b in set(bins)]
        if scheme == "q5":
            missed = test.y > test.upper_log + q[predicted]
            expensive = []
            for b in range(5):
                mine = (predicted == b) & (test.price > 50000)
                lost = test[mine & missed]
                expensive.append((b, mine.sum(), len(lost), *lost.mid.quantile([0.25, 0.5, 0.75]), lost.price.median()))
    same(spark, "mondrian_binning_variants", folder, out)
    same(spark, "missed_expensive_by_bin", folder, expensive)


def robust_z(rows):
    r = (rows.y - rows.pred_log).dropna()
    return r, (r - r.median()) / (1.4826 * (r - r.median()).abs().median())


def test_residual_reports(spark, scored):
    folder, rows = scored
    r, z = robust_z(rows)
    dollars, price = (rows.price - rows.pred.round())[r.index], rows.price[r.index]  # predicted prices are whole dollars
    cheap, expensive = price < 10000, price > 30000
    same(spark, "residual_spread_by_price", folder,
         [("all", len(r), r.std(ddof=0), None)] + [(name, m.sum(), r[m].std(), dollars[m].std()) for name, m in (("cheap", cheap), ("expensive", expensive))])
    outside = {a: ~bands(rows, a)[1].covered for a in (0.1, 0.01)}
    both = outside[0.1].index.intersection(z.index)
    out90, out99, flag = outside[0.1][both], outside[0.01][both], z[both].abs() > 3.5
    same(spark, "interval_exceedance_vs_mad", folder, [(len(both), out90.sum(), out99.sum(), flag.sum(), (out90 & flag).sum(), (out99 & flag).sum())])


def test_keyword_share(spark, scored):
    folder, rows = scored
    test = rows[(rows.role == "test") & rows.pred_log.notna()]
    flag = ((test.desc_trim_luxury == 1) | (test.desc_equip_count > 0)).astype(float)
    expensive = test.price > 30000
    groups = {"underpredicted": expensive & (test.pred < 0.6 * test.price), "expensive": expensive, "all": test.price > 0}
    same(spark, "keyword_share_underpredicted", folder, [(g, m.sum(), flag[m].mean()) for g, m in groups.items()])


def test_contamination_gate(spark, scored):
    folder, rows = scored
    test = rows[(rows.role == "test") & rows.pred_log.notna()]
    others = inputs.cleaned(spark, folder).toPandas()
    others = others[~others.id.isin(test.id)]
    known = {key: g for key, g in others.groupby(["manufacturer", "model", "year"], dropna=False)}

    def copied(t):
        near = next((g for key, g in known.items() if all(a == b or (pd.isna(a) and pd.isna(b)) for a, b in zip(key, (t.manufacturer, t.model, t.year)))), None)
        return near is not None and (((near.odometer - t.odometer).abs() <= 500) & ((near.price - t.price).abs() / np.maximum(np.maximum(near.price, t.price), 1) <= 0.05)).any()
    contaminated = test.apply(copied, axis=1)
    subsets, e = {"all": test.price > 0, "contaminated": contaminated, "clean": ~contaminated}, test.price - test.pred
    rmse = {s: np.sqrt((e[m] ** 2).mean()) for s, m in subsets.items()}
    change = {s: 100 * (v / rmse["all"] - 1) for s, v in rmse.items()}
    passed = bool(100 * contaminated.mean() < 1 and abs(change["clean"]) < 2)
    spread = {s: ((test.price[m] - test.price[m].mean()) ** 2).sum() or np.nan for s, m in subsets.items()}
    out = [(s, m.sum(), rmse[s], e[m].abs().mean(), (100 * e[m].abs() / test.price[m]).mean(), 1 - (e[m] ** 2).sum() / spread[s], change[s], passed)
           for s, m in subsets.items()]
    same(spark, "contamination_metric_gate", folder, out)
