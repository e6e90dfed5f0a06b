"""Reports over whole tables against plain pandas computations on the same cleaned listings."""

import re

import numpy as np
import pandas as pd
import pytest

from frames import mismatches
from lotwise.functions.text import EQUIPMENT_PHRASES, TRIM_LUXURY_PHRASES
from lotwise.operators.clean import parse_posts
from lotwise.plans import inputs, profiling

SPACE = " \t\r\n"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    """The folder, the parsed raw posts and the cleaned listings with features, as pandas frames."""
    folder = f"{data_root}/{request.param}"
    return folder, parse_posts(inputs.posts(spark, folder)).toPandas(), inputs.model_table(spark, folder).toPandas(), inputs.cleaned(spark, folder).toPandas()


def same(spark, name, folder, rows, columns):
    got = getattr(profiling, name)(spark, folder).toPandas()
    assert list(got.columns) == columns
    want = pd.DataFrame(rows, columns=columns)
    assert mismatches(got, want) == []


def category_rows(raw, clean):
    for c in ("manufacturer", "state", "condition", "title_status", "type"):
        a, b = raw[c].value_counts(), clean[c].value_counts()
        for v in {*a.index, *b.index}:
            n, m = a.get(v, 0), b.get(v, 0)
            shares = 100 * n / a.sum(), 100 * m / b.sum()
            yield c, v, n, m, 100 * m / n if n else None, *shares, shares[1] - shares[0]


def test_retention_and_drift(spark, tables):
    folder, raw, _, clean = tables
    rows = list(category_rows(raw, clean))
    same(spark, "retention_by_category", folder, rows, ["column_name", "value", "raw_rows", "clean_rows", "retention_pct", "raw_share", "clean_share", "drift_pp"])
    got = profiling.largest_segment_drift(spark, folder).first()
    assert abs(got.drift_pp) == pytest.approx(max(abs(r[-1]) for r in rows))
    assert any(r[:2] == got[:2] and r[-1] == pytest.approx(got.drift_pp) for r in rows)


def test_retention_by_band(spark, tables):
    folder, raw, _, clean = tables
    inf, rows = float("inf"), []
    for measure, edges in (("price", [-inf, 0, 499, 5000, 10000, 20000, 50000, 150000, inf]), ("year", [-inf, 1969, 1990, 2000, 2010, 2015, 2020, 2022, inf])):
        for a, b in zip(edges, edges[1:]):
            n, m = (int(((f[measure] > a) & (f[measure] <= b)).sum()) for f in (raw, clean))
            rows.append((measure, f"{a}-{b}", n, m, 100 * m / n if n else None))
    same(spark, "retention_by_band", folder, rows, ["measure", "band", "raw_rows", "clean_rows", "retention_pct"])


def test_missing_values_before_and_after(spark, data_root, tables):
    folder, _, _, clean = tables
    raw = inputs.posts(spark, folder).toPandas()
    shares = [(c, 100 * raw[c].isna().mean(), 100 * clean[c].isna().mean()) for c in clean.columns]
    same(spark, "missingness_shift", folder, [(*r, r[2] - r[1]) for r in shares], ["column_name", "raw_missing_pct", "clean_missing_pct", "shift_pp"])


def test_describe_before_and_after(spark, tables):
    folder, raw, _, clean = tables
    def stats(values):
        v = values.dropna().astype(float)
        return {"count": len(v), "mean": v.mean(), "std": v.std(), "min": v.min(), "p25": v.quantile(0.25), "p50": v.median(), "p75": v.quantile(0.75), "max": v.max()}
    rows = [(c, "nulls", None, clean[c].isna().sum()) for c in clean.columns]
    for c in ("price", "year", "odometer"):
        before, after = stats(raw["year_value" if c == "year" else c]), stats(clean[c])
        rows += [(c, s, before[s], after[s]) for s in before]
    same(spark, "clean_before_after_describe", folder, rows, ["column_name", "stat", "before_value", "after_value"])


def test_box_statistics(spark, tables):
    folder, _, _, clean = tables
    rows = []
    for grouping in ("type", "condition"):
        for level, price in clean.dropna(subset=[grouping]).groupby(grouping)["price"]:
            q1, middle, q3 = price.quantile([0.25, 0.5, 0.75])
            low, high = price[price >= q1 - 1.5 * (q3 - q1)].min(), price[price <= q3 + 1.5 * (q3 - q1)].max()
            rows.append((grouping, level, len(price), q1, middle, q3, low, high, int(((price < low) | (price > high)).sum())))
    same(spark, "price_box_by_type_condition", folder, rows, ["grouping", "level", "rows", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"])


def pearson(a, b):
    both = a.notna() & b.notna()
    a, b = a[both].astype(float), b[both].astype(float)
    return both.sum(), np.corrcoef(a, b)[0, 1] if len(a) > 1 and a.nunique() > 1 and b.nunique() > 1 else None


def test_correlations(spark, tables):
    folder, _, features, clean = tables
    features = features.assign(log_price=np.log1p(features.price))
    columns = ["price", "log_price", "age", "year", "odometer", "log_odometer", "mileage_per_year", "cylinders_num"]
    same(spark, "numeric_correlation_matrix", folder, [(a, b, *pearson(features[a], features[b])) for a in columns for b in columns], ["col_a", "col_b", "pairs", "r"])
    sparse = ["condition", "drive", "type", "paint_color", "cylinders", "size"]
    missing = clean[sparse].isna().astype(float)
    same(spark, "missingness_cooccurrence", folder, [(a, b, pearson(missing[a], missing[b])[1]) for a in sparse for b in sparse], ["col_a", "col_b", "phi"])


def test_vin_and_condition_confound(spark, tables):
    folder, _, features, _ = tables
    flags = {"has_vin": features.VIN.fillna("").str.strip(SPACE) != "", "cond_missing": features.condition.isna()}
    rows = []
    for name, flag in flags.items():
        for label, low, high in (("all", None, None), ("0-3", 0, 3), ("4-6", 3, 6), ("7-10", 6, 10), ("11-15", 10, 15), ("16+", 15, 60)):
            inside = (features.age > low) & (features.age <= high) if high else features.price.notna()
            yes, no = features.price[inside & flag].median(), features.price[inside & ~flag].median()
            rows.append((name, label, yes, no, yes / no))
    same(spark, "vin_condition_confound", folder, rows, ["flag", "age_bucket", "median_true", "median_false", "ratio"])


def test_description_reports(spark, tables):
    folder, _, features, clean = tables
    text, blank = clean.description, clean.description.str.strip(SPACE) == ""
    lengths = text[text.notna() & ~blank].str.len()
    same(spark, "description_availability", folder, [(len(clean), text.isna().sum(), blank.sum(), len(lengths), *lengths.quantile([0.1, 0.5, 0.9]))],
         ["rows", "null_rows", "blank_rows", "usable_rows", "len_p10", "len_p50", "len_p90"])
    broad = text.fillna("").str.lower().map(lambda t: int(any(k in t for k in TRIM_LUXURY_PHRASES + EQUIPMENT_PHRASES)))
    same(spark, "broad_keyword_flags", folder, [(f, len(p), len(p) / len(clean), p.median()) for f, p in clean.price.groupby(broad)], ["flag", "rows", "share", "median_price"])
    flagged = features.assign(flag=(features.desc_trim_luxury == 1) | (features.desc_equip_count > 0))
    premiums = [100 * (g.price[g.flag].median() / g.price[~g.flag].median() - 1) for _, g in flagged.groupby(["manufacturer", "model", "year"])
                if len(g) >= 20 and g.flag.nunique() == 2]
    quartiles = np.quantile(premiums, [0.25, 0.5, 0.75]) if premiums else [None] * 3
    same(spark, "keyword_price_premium", folder, [(len(premiums), *quartiles)], ["groups", "premium_p25", "premium_median", "premium_p75"])


def test_junk_rules(spark, tables):
    folder, _, _, clean = tables
    text = clean.description.fillna("").str.lower()

    def word(words):  # whole words: a dealership is no "dealer"
        return re.compile(r"\b(" + "|".join(words) + r")\b")
    rules = {"wanted": text.str[:200].map(lambda t: bool(word(["wanted"]).search(t))),
             "no_vehicle": clean.model.isna() & ~text.map(lambda t: bool(word(["car", "truck", "vehicle", "miles"]).search(t))),
             "commercial": text.map(lambda t: bool(word(["financing", "dealer", "we buy"]).search(t)))}
    hits = pd.DataFrame(rules)
    rows = []
    for name in (*rules, "union"):
        hit = hits.any(axis=1) if name == "union" else hits[name]
        overlap = None if name == "union" else int((hit & hits.drop(columns=name).any(axis=1)).sum())
        rows.append((name, hit.sum(), hit.mean(), overlap, clean.price[hit].median(), clean.price[~hit].median(), (hit & clean.price.between(50000, 150000)).sum()))
    same(spark, "junk_rule_report", folder, rows, ["rule", "matches", "share", "overlap_any_other", "median_price_flagged", "median_price_unflagged", "reach_50k"])


def test_approximate_reports(spark, tables):
    folder, _, _, clean = tables
    got = profiling.approx_median_price_by_manufacturer(spark, folder).toPandas().set_index("manufacturer")
    assert set(got.index) == set(clean.manufacturer)
    for make, price in clean.price.groupby(clean.manufacturer):
        own = got.loc[make]
        for level, value in ((0.5, own.p50), (0.9, own.p90)):
            assert (price < value).mean() <= level + 0.02 and (price <= value).mean() >= level - 0.02
    models = profiling.approx_distinct_models(spark, folder).toPandas().set_index("state").distinct_models
    for state, names in clean.model.groupby(clean.state):
        assert abs(models[state] - names.nunique()) <= max(1, 0.15 * names.nunique())
