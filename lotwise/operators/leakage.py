"""Near-duplicate leakage between splits: a band semi-join without a cross product.

A held-out row t is contaminated when a training row r has the same
(manufacturer, model, year) - nulls equal - and |odometer difference| <= b
and |price difference| / max(prices, 1) <= p.  Rows are bucketed by
odometer with width b and by log price with width -ln(1 - p); each held-out row
probes its own and the neighbouring buckets, so the join is an equi-join on
(make, model, year, both buckets) followed by the exact band filter.  Every true
match shares a probed bucket, and no pair farther apart than one bucket in either
is ever formed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ("manufacturer", "model", "year")
DEFAULT_BANDS = ((250.0, 0.02), (500.0, 0.05), (1000.0, 0.10))


_COMBO = ("odometer", "price")


def _combos(df: DataFrame, key_cols, weighted: bool) -> DataFrame:
    """Distinct (keys, odometer, price) value combinations; exact re-posts collapse into one."""
    cols = [*key_cols, *_COMBO]
    if weighted:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("w"))
    return df.select(*cols).distinct()


def _price_bucket(price_band: float) -> Column:
    """Log-price bucket; prices within the band differ by one bucket at most.  A band of 1 or more allows any price."""
    if price_band >= 1:
        return F.lit(0).cast("long")
    width = max(-math.log1p(-price_band), 1e-6) * (1 + 1e-9)  # a little wider, so that rounding parts no pair
    return F.floor(F.log(F.greatest(F.col("price"), F.lit(1.0))) / width)


def _neighbours(bucket: Column) -> Column:
    return F.explode(F.array(*[bucket + d for d in (-1, 0, 1)]))


def _pairs(held_out: DataFrame, train: DataFrame, odo_band: float, price_band: float, key_cols=KEY_COLUMNS) -> DataFrame:
    """Candidate pairs of held-out and training value combinations in neighbouring odometer and price buckets.

    Both sides are reduced to distinct value combinations first (the training
    side keeps a row count ``w``), so a vehicle re-posted many times forms one
    pair per distinct value, not one per pair of posts.
    """
    t = _combos(held_out, key_cols, weighted=False).select(
        *[F.col(c).alias(f"t_{c}") for c in key_cols], F.col("odometer").alias("t_odometer"),
        F.col("price").alias("t_price"), _price_bucket(price_band).alias("own_price_bucket"),
        _neighbours(F.floor(F.col("odometer") / odo_band)).alias("bucket"))
    t = t.select("*", _neighbours(F.col("own_price_bucket")).alias("price_bucket"))
    r = _combos(train, key_cols, weighted=True).select(
        *[F.col(c).alias(f"r_{c}") for c in key_cols], F.col("odometer").alias("r_odometer"),
        F.col("price").alias("r_price"), "w", F.floor(F.col("odometer") / odo_band).alias("bucket"),
        _price_bucket(price_band).alias("price_bucket"))
    cond = [t["bucket"] == r["bucket"], t["price_bucket"] == r["price_bucket"]] + [t[f"t_{c}"].eqNullSafe(r[f"r_{c}"]) for c in key_cols]
    pairs = t.join(r, cond)
    return pairs.select(*[f"t_{c}" for c in (*key_cols, *_COMBO)], "w",
                        F.abs(F.col("t_odometer") - F.col("r_odometer")).alias("d_odo"),
                        (F.abs(F.col("t_price") - F.col("r_price"))
                         / F.greatest(F.col("t_price"), F.col("r_price"), F.lit(1.0))).alias("d_price"))


def _back_to_rows(held_out: DataFrame, per_combo: DataFrame, key_cols) -> DataFrame:
    cols = [*key_cols, *_COMBO]
    cond = [held_out[c].eqNullSafe(per_combo[f"t_{c}"]) for c in cols]
    return held_out.join(per_combo, cond, "inner")


def near_duplicate_matches(held_out: DataFrame, train: DataFrame, odo_band: float = 500.0,
                           price_band: float = 0.05, key_cols=KEY_COLUMNS) -> DataFrame:
    """One row per contaminated held-out id with the number of matching training rows."""
    p = _pairs(held_out, train, odo_band, price_band, key_cols)
    hit = (F.col("d_odo") <= odo_band) & (F.col("d_price") <= price_band)
    per_combo = p.filter(hit).groupBy(*[f"t_{c}" for c in (*key_cols, *_COMBO)]).agg(
        F.sum("w").alias("matches"))
    return _back_to_rows(held_out, per_combo, key_cols).select("id", F.col("matches").cast("long"))


def band_sweep(held_out: DataFrame, train: DataFrame, bands=DEFAULT_BANDS, key_cols=KEY_COLUMNS) -> DataFrame:
    """Contaminated counts for several bands from one join at the widest odometer and price bands."""
    p = _pairs(held_out, train, max(b for b, _ in bands), max(q for _, q in bands), key_cols)
    per_combo = p.groupBy(*[f"t_{c}" for c in (*key_cols, *_COMBO)]).agg(*[
        F.max(((F.col("d_odo") <= b) & (F.col("d_price") <= q)).cast("int")).alias(f"hit{i}")
        for i, (b, q) in enumerate(bands)])
    rows = _back_to_rows(held_out, per_combo, key_cols)
    counts = rows.agg(*[F.coalesce(F.sum(f"hit{i}"), F.lit(0)).alias(f"c{i}") for i in range(len(bands))])
    total = held_out.agg(F.count(F.lit(1)).alias("test_rows"))
    k = "_sweep_key"
    both = counts.withColumn(k, F.lit(1)).join(F.broadcast(total.withColumn(k, F.lit(1))), k)
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(float(b)).alias("odometer_band"), F.lit(float(q)).alias("price_band"),
                 F.col("test_rows").alias("test_rows"), F.col(f"c{i}").cast("long").alias("contaminated"),
                 F.when(F.col("test_rows") > 0, 100.0 * F.col(f"c{i}") / F.col("test_rows"))
                 .alias("contaminated_pct"))
        for i, (b, q) in enumerate(bands)])))
