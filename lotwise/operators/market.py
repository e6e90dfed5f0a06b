"""Market profiling tables over cleaned listings with features.

Every table is an aggregation whose shuffle carries one partial row per group
and map task.  Exact medians use Spark's ``percentile`` on price, a heaped and
bounded field, so the per-group value maps stay small at any row count.  Label
spines (ages, bands, grid cells) are generated from parameters with
``sequence``/``explode``, never collected, so empty cells are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.functions.binning import band_labels, right_closed_label
from lotwise.functions.parse import is_blank
from lotwise.functions.stats import adjusted_skewness, count_if, median, quantile, quantiles

CORRELATION_COLUMNS = (
    "price", "log_price", "age", "year", "odometer", "log_odometer", "mileage_per_year", "cylinders_num",
)
SPARSE_COLUMNS = ("condition", "drive", "type", "paint_color", "cylinders", "size")
GRID_AGE_EDGES = (0, 2, 4, 6, 8, 10, 13, 16, 20, 60)
GRID_ODOMETER_EDGES = (0, 20000, 40000, 60000, 80000, 100000, 130000, 160000, 200000, 500000)
CARDINALITY_BANDS = ((1, 1, "1"), (2, 4, "2-4"), (5, 19, "5-19"), (20, 99, "20-99"), (100, None, "100+"))


def _label_spine(df: DataFrame, name: str, labels) -> DataFrame:
    """A frame of one row per label, derived from ``df``'s session without a scan."""
    spark = df.sparkSession
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in labels])).alias(name))


def _grid_spine(df: DataFrame, names, label_lists) -> DataFrame:
    """One row per combination of labels (a small grid built from parameters)."""
    import itertools
    spark = df.sparkSession
    combos = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, combo)])
              for combo in itertools.product(*label_lists)]
    return spark.range(1).select(F.inline(F.array(*combos)))


def price_skewness(features: DataFrame) -> DataFrame:
    """Adjusted skewness of price and log price."""
    agg = features.agg(
        F.count("price").alias("n_p"), adjusted_skewness("price").alias("s_p"),
        F.count("log_price").alias("n_l"), adjusted_skewness("log_price").alias("s_l"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("price").alias("measure"), F.col("n_p").cast("long").alias("n"), F.col("s_p").alias("skew")),
        F.struct(F.lit("log_price").alias("measure"), F.col("n_l").cast("long").alias("n"),
                 F.col("s_l").alias("skew")))))


def depreciation_milestones(features: DataFrame, ages=(1, 5, 10)) -> DataFrame:
    """Median price at chosen ages and percent of value lost from the first one."""
    exprs = []
    for a in ages:
        hit = F.col("age") == a
        exprs += [count_if(hit).alias(f"n{a}"), median(F.when(hit, F.col("price"))).alias(f"m{a}")]
    agg = features.agg(*exprs)
    base = F.col(f"m{ages[0]}")
    structs = []
    for a in ages:
        m = F.col(f"m{a}")
        structs.append(F.struct(
            F.lit(a).cast("int").alias("age"), F.col(f"n{a}").alias("rows"), m.alias("median_price"),
            F.when(m.isNotNull() & base.isNotNull(), 100.0 * (1 - m / base)).alias("pct_lost")))
    return agg.select(F.inline(F.array(*structs)))


def top_by_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The n most frequent non-null values of ``key`` (ties by value ascending), with counts and rank."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc(key))
    # one row per distinct key: the ranking runs on the small aggregate
    return counts.withColumn("top_rank", F.row_number().over(w)).filter(F.col("top_rank") <= n)


def depreciation_curve(features: DataFrame, top_n: int = 6, max_age: int = 30) -> DataFrame:
    """Median price by age for the most listed manufacturers; every age kept, gaps null."""
    top = top_by_rows(features, "manufacturer", top_n).select("manufacturer")
    # top holds at most top_n rows: broadcasting it is bounded
    rows = features.join(F.broadcast(top), "manufacturer", "left_semi").filter(F.col("age").between(1, max_age))
    stats = rows.groupBy("manufacturer", "age").agg(F.count(F.lit(1)).alias("rows"),
                                                     median("price").alias("median_price"))
    spine = top.select("manufacturer", F.explode(F.sequence(F.lit(1), F.lit(max_age))).alias("age"))
    return (spine.join(stats, ["manufacturer", "age"], "left")
            .select("manufacturer", F.col("age").cast("int"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    "median_price"))


def _one_row(df: DataFrame, *exprs) -> DataFrame:
    return df.agg(*exprs)


def _attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (a broadcast of that one row)."""
    k = "_attach_key"
    return df.withColumn(k, F.lit(1)).join(F.broadcast(one_row.withColumn(k, F.lit(1))), k).drop(k)


def odometer_price_bins(features: DataFrame, n_bins: int = 39, cap_q: float = 0.99) -> DataFrame:
    """Median price in equal-width right-closed odometer bins from 0 to the cap percentile."""
    cap = _one_row(features, quantile("odometer", cap_q).alias("cap"))
    x = F.col("odometer")
    w = F.col("cap") / n_bins
    raw_bin = F.ceil(x / w)
    # settle values that sit on an edge after floating-point division
    b = (F.when(x <= (raw_bin - 1) * w, raw_bin - 1).when(x > raw_bin * w, raw_bin + 1).otherwise(raw_bin))
    binned = (_attach(features.select("odometer", "price"), cap).filter(x <= F.col("cap"))
              .withColumn("bin", F.least(F.greatest(b, F.lit(1)), F.lit(n_bins)).cast("int")))
    return (binned.groupBy("bin").agg(F.first("cap").alias("cap"), F.count(F.lit(1)).alias("rows"),
                                       median("price").alias("median_price"))
            .select("bin", ((F.col("bin") - 1) * F.col("cap") / n_bins).alias("bin_lower"),
                    (F.col("bin") * F.col("cap") / n_bins).alias("bin_upper"), "rows", "median_price"))


def box_stats(df: DataFrame, value: str, groupings) -> DataFrame:
    """Box-plot statistics of ``value`` per level of each grouping column (null levels left out)."""
    long = df.select(F.col(value).alias("v"), F.inline(F.array(*[
        F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("level")) for g in groupings])))
    long = long.filter(F.col("level").isNotNull())
    qs = (long.groupBy("grouping", "level")
          .agg(F.count(F.lit(1)).alias("rows"), quantiles("v", (0.25, 0.5, 0.75)).alias("q"))
          .select("grouping", "level", "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                  F.col("q")[2].alias("q3")))
    fenced = qs.withColumn("lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
               .withColumn("hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # one row per level; Spark broadcasts it when small (adaptive join selection)
    joined = long.join(fenced.select("grouping", "level", "lo_fence", "hi_fence"), ["grouping", "level"])
    whiskers = joined.groupBy("grouping", "level").agg(
        F.min(F.when(F.col("v") >= F.col("lo_fence"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("hi_fence"), F.col("v"))).alias("whisker_high"))
    out = qs.join(whiskers, ["grouping", "level"])
    outliers = joined.join(whiskers, ["grouping", "level"]).groupBy("grouping", "level").agg(
        count_if((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high"))).alias("outliers"))
    return out.join(outliers, ["grouping", "level"]).select(
        "grouping", "level", "rows", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        "whisker_low", "whisker_high", "outliers")


def price_box_by_type_condition(features: DataFrame) -> DataFrame:
    return box_stats(features, "price", ("type", "condition")).drop("iqr")


def manufacturer_median_price(features: DataFrame, min_count: int = 500) -> DataFrame:
    """Median price per manufacturer with at least ``min_count`` listings."""
    return (features.filter(F.col("manufacturer").isNotNull()).groupBy("manufacturer")
            .agg(F.count(F.lit(1)).alias("rows"), median("price").alias("median_price"))
            .filter(F.col("rows") >= min_count))


def state_median_spread(features: DataFrame, top_bottom: int = 12) -> DataFrame:
    """Highest and lowest state medians and the max/min spread ratio."""
    med = features.filter(F.col("state").isNotNull()).groupBy("state").agg(median("price").alias("median_price"))
    # one row per state: windows below run on the small aggregate
    ratio = Window.partitionBy(F.lit(1))
    med = med.withColumn("spread_ratio", F.max("median_price").over(ratio) / F.min("median_price").over(ratio))
    top = med.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("median_price"), "state"))) \
             .withColumn("side", F.lit("top"))
    bottom = med.withColumn("rank", F.row_number().over(Window.orderBy(F.asc("median_price"), "state"))) \
                .withColumn("side", F.lit("bottom"))
    cols = ["side", F.col("rank").cast("int").alias("rank"), "state", "median_price", "spread_ratio"]
    return top.filter(F.col("rank") <= top_bottom).select(*cols).unionByName(
        bottom.filter(F.col("rank") <= top_bottom).select(*cols))


def _pair_corr(a, b):
    """Pearson r over rows where both are non-null; null if < 2 pairs or no spread."""
    both = a.isNotNull() & b.isNotNull()
    xa, xb = F.when(both, a), F.when(both, b)
    n = F.count(xa)
    cov = F.covar_pop(xa, xb)
    va, vb = F.var_pop(xa), F.var_pop(xb)
    r = F.when((n >= 2) & (va > 0) & (vb > 0), cov / F.sqrt(va * vb))
    return n, F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)


def correlation_matrix(df: DataFrame, columns=CORRELATION_COLUMNS, value_name: str = "r",
                       with_pairs: bool = True) -> DataFrame:
    """All ordered pairs of columns with pair counts and pairwise-complete Pearson r (one pass)."""
    cols = list(columns)
    exprs, structs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            n, r = _pair_corr(F.col(a).cast("double"), F.col(b).cast("double"))
            if i == j:
                r = F.when(n >= 2, F.when(F.var_pop(F.when(F.col(a).isNotNull(), F.col(a))) > 0, F.lit(1.0)))
            exprs += [n.alias(f"n_{i}_{j}"), r.alias(f"r_{i}_{j}")]
    agg = df.agg(*exprs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            fields = [F.lit(a).alias("col_a"), F.lit(b).alias("col_b")]
            if with_pairs:
                fields.append(F.col(f"n_{lo}_{hi}").cast("long").alias("pairs"))
            fields.append(F.col(f"r_{lo}_{hi}").alias(value_name))
            structs.append(F.struct(*fields))
    return agg.select(F.inline(F.array(*structs)))


def numeric_correlation_matrix(features: DataFrame) -> DataFrame:
    return correlation_matrix(features, CORRELATION_COLUMNS)


def missingness_cooccurrence(features: DataFrame, columns=SPARSE_COLUMNS) -> DataFrame:
    """Phi coefficient between null indicators of sparse columns (all ordered pairs)."""
    ind = features.select(*[F.col(c).isNull().cast("double").alias(c) for c in columns])
    return correlation_matrix(ind, columns, value_name="phi", with_pairs=False)


def price_value_heaping(features: DataFrame, top_n: int = 12) -> DataFrame:
    """Most common price endings (price mod 1000), shares of 995 and 000 endings, round odometers."""
    e = features.select((F.col("price").cast("long") % 1000).cast("int").alias("ending"),
                        ((F.col("odometer").cast("long") % 1000) == 0).alias("round_odo"))
    overall = e.agg(F.count(F.lit(1)).alias("n"), count_if(F.col("ending") == 995).alias("n995"),
                    count_if(F.col("ending") == 0).alias("n000"), count_if(F.col("round_odo")).alias("nround"))
    counts = e.groupBy("ending").agg(F.count(F.lit(1)).alias("rows"))
    # at most 1000 endings: the ranking window runs on a bounded frame
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), "ending"))) \
                   .filter(F.col("rank") <= top_n)
    return _attach(ranked, overall).select(
        F.col("rank").cast("int"), "ending", "rows", (F.col("rows") / F.col("n")).alias("share"),
        (F.col("n995") / F.col("n")).alias("share_995"), (F.col("n000") / F.col("n")).alias("share_000"),
        (F.col("nround") / F.col("n")).alias("share_round_odometer"))


def age_bucket(c="age", edges=C.AGE_BUCKET_EDGES, labels=C.AGE_BUCKET_LABELS):
    return right_closed_label(c, edges, labels)


def price_segment(c="price", edges=C.PRICE_SEGMENT_EDGES, labels=C.PRICE_SEGMENT_LABELS):
    return right_closed_label(c, edges, labels)


def vin_condition_confound(features: DataFrame) -> DataFrame:
    """Median price with and without a VIN / a condition, overall and per age bucket."""
    base = features.select(
        "price",
        (F.col("VIN").isNotNull() & ~is_blank("VIN")).alias("has_vin"),
        F.col("condition").isNull().alias("cond_missing"),
        age_bucket().alias("bucket"))
    long = base.select("price", F.inline(F.array(
        F.struct(F.lit("has_vin").alias("flag"), F.col("has_vin").alias("v")),
        F.struct(F.lit("cond_missing").alias("flag"), F.col("cond_missing").alias("v")))),
        F.array(F.lit("all"), F.col("bucket")).alias("buckets"))
    long = long.select("price", "flag", "v", F.explode("buckets").alias("age_bucket")) \
               .filter(F.col("age_bucket").isNotNull())
    stats = long.groupBy("flag", "age_bucket").agg(
        median(F.when(F.col("v"), F.col("price"))).alias("median_true"),
        median(F.when(~F.col("v"), F.col("price"))).alias("median_false"))
    spine = _grid_spine(features, ("flag", "age_bucket"),
                        (["has_vin", "cond_missing"], ["all", *C.AGE_BUCKET_LABELS]))
    return spine.join(stats, ["flag", "age_bucket"], "left").select(
        "flag", "age_bucket", "median_true", "median_false",
        (F.col("median_true") / F.col("median_false")).alias("ratio"))


def age_odometer_median_grid(features: DataFrame, age_edges=GRID_AGE_EDGES,
                             odo_edges=GRID_ODOMETER_EDGES) -> DataFrame:
    """Median price over an age x odometer band grid; all cells kept."""
    age_labels, odo_labels = band_labels(age_edges), band_labels(odo_edges)
    cells = features.select(
        right_closed_label("age", age_edges, age_labels).alias("age_band"),
        right_closed_label("odometer", odo_edges, odo_labels).alias("odometer_band"), "price",
    ).filter(F.col("age_band").isNotNull() & F.col("odometer_band").isNotNull())
    stats = cells.groupBy("age_band", "odometer_band").agg(F.count(F.lit(1)).alias("rows"),
                                                           median("price").alias("median_price"))
    spine = _grid_spine(features, ("age_band", "odometer_band"), (age_labels, odo_labels))
    return spine.join(stats, ["age_band", "odometer_band"], "left").select(
        "age_band", "odometer_band", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "median_price")


def model_cardinality_bands(features: DataFrame, bands=CARDINALITY_BANDS) -> DataFrame:
    """Distinct models, and models and listings per model-frequency band (all bands kept)."""
    per_model = features.filter(F.col("model").isNotNull()).groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    band = None
    for lo, hi, label in bands:
        cond = (F.col("n") >= lo) if hi is None else F.col("n").between(lo, hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    per_band = per_model.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("models"),
                                                         F.sum("n").alias("listings"))
    overall = per_model.agg(F.count(F.lit(1)).alias("distinct_models"),
                            F.avg((F.col("n") < 5).cast("double")).alias("share_models_under_5"))
    spine = _label_spine(features, "band", [b[2] for b in bands])
    return _attach(spine.join(per_band, "band", "left"), overall).select(
        "band", F.coalesce("models", F.lit(0)).cast("long").alias("models"),
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
        F.col("distinct_models").cast("long"), "share_models_under_5")


def date_span_and_drive_share(features: DataFrame, drive_value: str = "4wd") -> DataFrame:
    """Posting span in whole days and per-state share of a drive type against the overall share."""
    is_drive = F.coalesce(F.col("drive") == drive_value, F.lit(False)).cast("double")
    overall = features.agg(
        F.avg(is_drive).alias("overall_4wd"),
        F.floor((F.unix_micros(F.max("posting_date")) - F.unix_micros(F.min("posting_date")))
                / 86_400_000_000).cast("int").alias("span_days"))
    per_state = features.filter(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(is_drive).alias("share_4wd"))
    return _attach(per_state, overall).select("state", "rows", "share_4wd", "overall_4wd", "span_days")


def cheapest_top_manufacturer(features: DataFrame, top_n: int = 6) -> DataFrame:
    """Among the most listed manufacturers, the one with the lowest median price."""
    top = top_by_rows(features, "manufacturer", top_n).select("manufacturer")
    meds = (features.join(F.broadcast(top), "manufacturer", "left_semi").groupBy("manufacturer")
            .agg(F.count(F.lit(1)).alias("rows"), median("price").alias("median_price")))
    # at most top_n rows
    best = meds.withColumn("_r", F.row_number().over(Window.orderBy("median_price", "manufacturer")))
    return best.filter(F.col("_r") == 1).select("manufacturer", "rows", "median_price")


def histogram(df: DataFrame, measures, n_bins: int = 60) -> DataFrame:
    """Equal-width histograms from min to max (maximum in the last bin); non-empty bins only."""
    out = None
    for name, expr in measures:
        x = df.select(expr.alias("x")).filter(F.col("x").isNotNull())
        rng = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        w = (F.col("hi") - F.col("lo")) / n_bins
        b = F.when(w > 0, F.least(F.floor((F.col("x") - F.col("lo")) / w), F.lit(n_bins - 1))).otherwise(0)
        h = (_attach(x, rng).withColumn("bin", b.cast("int"))
             .groupBy("bin").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("measure"), "bin",
                     (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / n_bins).alias("bin_lower"), "rows"))
        out = h if out is None else out.unionByName(h)
    return out


def price_histogram(features: DataFrame, n_bins: int = 60) -> DataFrame:
    return histogram(features, [("price", F.col("price")), ("log_price", F.log1p("price"))], n_bins)


def naive_price_baselines(features: DataFrame) -> DataFrame:
    """Price std (n-1) and the mean absolute error of always predicting the median."""
    med = features.agg(F.count(F.lit(1)).alias("rows"), F.stddev_samp("price").alias("price_std"),
                       median("price").alias("median_price"))
    mae = _attach(features.select("price"), med).agg(
        F.first("rows").alias("rows"), F.first("price_std").alias("price_std"),
        F.first("median_price").alias("median_price"),
        F.avg(F.abs(F.col("price") - F.col("median_price"))).alias("mae_median"))
    return mae


def approx_median_price_by_manufacturer(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90 of price per manufacturer (rank error about 1/accuracy), exact counts."""
    return (features.filter(F.col("manufacturer").isNotNull()).groupBy("manufacturer")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("price", F.array(F.lit(0.5), F.lit(0.9)), F.lit(accuracy)).alias("q"))
            .select("manufacturer", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_distinct_models(features: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct model names per state, exact row counts."""
    return (features.filter(F.col("state").isNotNull()).groupBy("state")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("model", rsd).cast("long").alias("distinct_models")))
