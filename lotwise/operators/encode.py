"""Leakage-safe feature encoding fitted on training rows.

Fitted state is kept as small DataFrames (medians: one row; target and
frequency maps: one row per category) and joined back, so nothing but the
low-cardinality vocabularies passes through the driver.  Category maps grow
with the number of categories, not rows; the joins let adaptive execution
broadcast them when they are small and split skewed categories when not.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.operators.quantiles import exact_quantiles, one_row
from lotwise.operators.split import kfold_assignment
from lotwise.sources import write_table

MISSING = "missing"
IMPUTE_NUMERIC = ("age", "odometer", "mileage_per_year", "cylinders_num")
IMPUTE_CATEGORICAL = ("condition", "drive", "type", "paint_color", "size")


def _attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    k = "_fit_key"
    return df.withColumn(k, F.lit(1)).join(F.broadcast(one_row.withColumn(k, F.lit(1))), k).drop(k)


# median imputation ---------------------------------------------------------------------------

def fit_medians(train: DataFrame, columns=IMPUTE_NUMERIC) -> DataFrame:
    """One-row frame of training medians (linear interpolation, nulls skipped)."""
    return one_row(train, **exact_quantiles(train, {f"{c}__median": (F.col(c), 0.5) for c in columns}))


def apply_medians(df: DataFrame, medians: DataFrame, columns=IMPUTE_NUMERIC) -> DataFrame:
    """Adds ``{col}_missing`` flags (always present) and fills nulls with the training median."""
    out = _attach_row(df, medians)
    for c in columns:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("int")) \
                 .withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"{c}__median")))
    return out.drop(*[f"{c}__median" for c in columns])


def fill_missing_categories(df: DataFrame, columns=IMPUTE_CATEGORICAL) -> DataFrame:
    """Null categories become the level 'missing'."""
    for c in columns:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(MISSING)))
    return df


# target encoding -----------------------------------------------------------------------------

def global_mean(train: DataFrame, y: str) -> DataFrame:
    return train.agg(F.avg(y).alias("_g"))


def oof_target_encode(train: DataFrame, cat: str, y: str, fold: str, smoothing: float = 20.0,
                      out: str = "te") -> DataFrame:
    """Out-of-fold smoothed mean of ``y`` per category: a row never sees its own fold's labels.

    enc = (S + m*g) / (N + m) with S, N the label sum and count of the
    category outside the row's fold; g is the mean over all training rows.
    One aggregation per (category, fold) replaces k separate passes.
    """
    c = F.coalesce(F.col(cat), F.lit(MISSING))
    base = train.withColumn("_cat", c)
    per_fold = base.groupBy("_cat", fold).agg(F.sum(y).alias("_s"), F.count(F.lit(1)).alias("_n"))
    # rows are (category, fold) pairs: the per-category window is over at most k rows each
    per_cat = Window.partitionBy("_cat")
    stats = per_fold.select("_cat", fold, (F.sum("_s").over(per_cat) - F.col("_s")).alias("_s_out"),
                            (F.sum("_n").over(per_cat) - F.col("_n")).alias("_n_out"))
    g = global_mean(train, y)
    j = _attach_row(base.join(stats, ["_cat", fold], "left"), g)
    enc = F.when(F.coalesce(F.col("_n_out"), F.lit(0)) > 0,
                 (F.col("_s_out") + smoothing * F.col("_g")) / (F.col("_n_out") + smoothing)).otherwise(F.col("_g"))
    return j.withColumn(out, enc).drop("_cat", "_s_out", "_n_out", "_g")


def fit_target_mapping(train: DataFrame, cat: str, y: str, smoothing: float = 20.0) -> tuple[DataFrame, DataFrame]:
    """(mapping category -> smoothed mean over all training rows, one-row global mean)."""
    g = global_mean(train, y)
    c = F.coalesce(F.col(cat), F.lit(MISSING))
    sums = train.groupBy(c.alias("_cat")).agg(F.sum(y).alias("_s"), F.count(F.lit(1)).alias("_n"))
    mapping = _attach_row(sums, g).select(
        "_cat", ((F.col("_s") + smoothing * F.col("_g")) / (F.col("_n") + smoothing)).alias("_enc"))
    return mapping, g


def apply_target_mapping(df: DataFrame, cat: str, mapping: DataFrame, g: DataFrame, out: str = "te") -> DataFrame:
    """Looks up each row's category; unseen categories get the global mean."""
    c = F.coalesce(F.col(cat), F.lit(MISSING))
    j = _attach_row(df.withColumn("_cat", c).join(mapping, "_cat", "left"), g)
    return j.withColumn(out, F.coalesce(F.col("_enc"), F.col("_g"))).drop("_cat", "_enc", "_g")


# frequency encoding --------------------------------------------------------------------------

def fit_frequency(train: DataFrame, cat: str) -> DataFrame:
    """Share of each category among training rows with a non-null category."""
    counts = train.filter(F.col(cat).isNotNull()).groupBy(F.col(cat).alias("_cat")).agg(
        F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return _attach_row(counts, total).select("_cat", (F.col("_n") / F.col("_total")).alias("_freq"))


def apply_frequency(df: DataFrame, cat: str, mapping: DataFrame, out: str = "freq") -> DataFrame:
    """Share of the row's category among training rows; null and unseen get 0."""
    j = df.join(mapping, df[cat] == mapping["_cat"], "left")
    return j.withColumn(out, F.coalesce(F.col("_freq"), F.lit(0.0))).drop("_cat", "_freq")


# one-hot -------------------------------------------------------------------------------------

def fit_vocabulary(train: DataFrame, columns) -> dict[str, list[str]]:
    """Sorted training levels per column (null as 'missing') minus the first level.

    The level lists are collected, as the one-hot layout is part of the plan; a
    column with about one level per row belongs into target encoding.
    """
    long = train.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias("v"))
        for c in columns]))).distinct()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for c, v in long.collect():
        levels[c].append(v)
    return {c: sorted(vs)[1:] for c, vs in levels.items()}


def one_hot_columns(vocab: dict[str, list[str]]):
    """(name, expression) per one-hot indicator; unseen levels give 0 everywhere."""
    out = []
    for c, levels in vocab.items():
        v = F.coalesce(F.col(c).cast("string"), F.lit(MISSING))
        for lv in levels:
            out.append((f"{c}={lv}", (v == F.lit(lv)).cast("int")))
    return out


def one_hot_long(df: DataFrame, vocab: dict[str, list[str]], key: str = "id") -> DataFrame:
    """Long form: one row per (row, column, vocabulary level) with value 0/1."""
    def indicators(c: str, levels: list[str]):
        v = F.coalesce(F.col(c).cast("string"), F.lit(MISSING))
        return F.transform(F.lit(levels), lambda level: F.struct(
            F.lit(c).alias("column_name"), level.alias("level"), (v == level).cast("int").alias("value")))
    return df.select(key, F.inline(F.concat(*[indicators(c, levels) for c, levels in vocab.items() if levels])))


# composite preprocessor ----------------------------------------------------------------------

@dataclass
class FeaturePreprocessor:
    """Imputation + flags + one-hot + encoding of the high-cardinality column, fitted on train.

    ``method`` is 'target' (out-of-fold on train, full mapping elsewhere),
    'frequency' or 'none' (column dropped).  Use ``fit_transform_train`` on
    training rows and ``transform`` on any other rows.
    """

    numeric_cols: tuple = C.NUMERIC_FEATURES
    low_card_cols: tuple = C.LOW_CARD_FEATURES
    high_card_col: str | None = C.HIGH_CARD_FEATURE
    method: str = "target"
    label_col: str = "label"
    smoothing: float = 20.0
    n_folds: int = 5
    seed: int = C.RANDOM_SEED
    features_col: str = "features"
    state: dict = field(default_factory=dict)

    def _encoded_name(self) -> str | None:
        if self.high_card_col is None or self.method == "none":
            return None
        return f"{self.high_card_col}_{'te' if self.method == 'target' else 'freq'}"

    def fit(self, train: DataFrame) -> "FeaturePreprocessor":
        self.state["medians"] = fit_medians(train, self.numeric_cols).cache()
        self.state["vocab"] = fit_vocabulary(train, self.low_card_cols)
        if self.method == "target":
            mapping, g = fit_target_mapping(train, self.high_card_col, self.label_col, self.smoothing)
            self.state["mapping"], self.state["g"] = mapping.cache(), g.cache()
        elif self.method == "frequency":
            self.state["mapping"] = fit_frequency(train, self.high_card_col).cache()
        return self

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric_cols) + [f"{c}_missing" for c in self.numeric_cols]
        names += [n for n, _ in one_hot_columns(self.state["vocab"])]
        enc = self._encoded_name()
        if enc:
            names.append(enc)
        return names

    @property
    def source_columns(self) -> list[str]:
        """The listing columns that features are made from, each once."""
        return list(dict.fromkeys([*self.numeric_cols, *self.low_card_cols, *([self.high_card_col] if self._encoded_name() else [])]))

    @property
    def feature_sources(self) -> list[str]:
        """The column that each feature comes from, in the order of ``feature_names``."""
        sources = [*self.numeric_cols, *self.numeric_cols, *(c for c, levels in self.state["vocab"].items() for _ in levels)]
        return sources + ([self.high_card_col] if self._encoded_name() else [])

    def _finish(self, df: DataFrame) -> DataFrame:
        df = apply_medians(df, self.state["medians"], self.numeric_cols)
        df = df.select("*", *[e.alias(n) for n, e in one_hot_columns(self.state["vocab"])])
        assembler = VectorAssembler(inputCols=self.feature_names, outputCol=self.features_col,
                                    handleInvalid="keep")
        return assembler.transform(df)

    def _encode(self, df: DataFrame) -> DataFrame:
        enc = self._encoded_name()
        if self.method == "target":
            return apply_target_mapping(df, self.high_card_col, self.state["mapping"], self.state["g"], enc)
        if self.method == "frequency":
            return apply_frequency(df, self.high_card_col, self.state["mapping"], enc)
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        return self._finish(self._encode(df))

    def fit_transform_train(self, train: DataFrame, fold_col: str | None = None) -> DataFrame:
        """Fit on ``train`` and encode it out-of-fold, so no training row sees its own label."""
        self.fit(train)
        if self.method != "target":
            return self.transform(train)
        if fold_col is None:
            fold_col = "_te_fold"
            train = kfold_assignment(train, self.n_folds, self.seed, fold_col=fold_col)
        enc = oof_target_encode(train, self.high_card_col, self.label_col, fold_col, self.smoothing,
                                self._encoded_name())
        if fold_col == "_te_fold":
            enc = enc.drop(fold_col)
        return self._finish(enc)

    def save(self, path: str) -> None:
        """Write settings and everything fitted below ``path``, replacing an earlier state there."""
        spark = SparkSession.getActiveSession()
        settings = {f.name: getattr(self, f.name) for f in fields(self) if f.name != "state"}
        write_table(spark.createDataFrame([(json.dumps(settings),)], "settings string"), f"{path}/settings")
        levels = [(c, i, v) for c, vs in self.state["vocab"].items() for i, v in enumerate(vs)]
        write_table(spark.createDataFrame(levels, "column_name string, nth int, level string"), f"{path}/vocab")
        for name in ("medians", "mapping", "g"):
            if name in self.state:
                write_table(self.state[name], f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeaturePreprocessor":
        """The preprocessor as it was saved; it transforms rows to the same features."""
        settings = json.loads(spark.read.parquet(f"{path}/settings").first()["settings"])
        pre = cls(**{k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()})
        pre.state["vocab"] = {c: [] for c in pre.low_card_cols}
        for r in spark.read.parquet(f"{path}/vocab").orderBy("column_name", "nth").collect():
            pre.state["vocab"][r["column_name"]].append(r["level"])
        needed = {"target": ("medians", "mapping", "g"), "frequency": ("medians", "mapping")}.get(pre.method, ("medians",))
        pre.state |= {name: spark.read.parquet(f"{path}/{name}") for name in needed}
        return pre
