"""Deterministic splits, folds and samples with exact quotas.

Row choice follows an MD5 order of ``seed:id`` (the same on any cluster and
any partitioning).  Quotas come from exact ranks computed in hash buckets
(see ``lotwise.functions.ranking``), so no step sorts a whole stratum in one
task.  The test set depends only on its own seed and share, never on the
validation share.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.functions.ranking import exact_rank, md5_key, unit_from_hex
from lotwise.session import cut_lineage

DECILE_LEVELS = tuple(round(0.1 * i, 1) for i in range(1, 10))


def add_price_strata(df: DataFrame, price_col: str = "price", levels=DECILE_LEVELS) -> DataFrame:
    """Adds ``stratum``: right-closed price-quantile band, repeated edges merged, minimum in band 0."""
    edges = df.agg(F.array_distinct(F.percentile(price_col, F.array(*[F.lit(q) for q in levels])))
                   .alias("_edges"))
    k = "_strata_key"
    joined = df.withColumn(k, F.lit(1)).join(F.broadcast(edges.withColumn(k, F.lit(1))), k).drop(k)
    stratum = F.size(F.filter("_edges", lambda e: F.col(price_col) > e))
    return joined.withColumn("stratum", stratum.cast("int")).drop("_edges")


def _quota_flag(df: DataFrame, salt: str, share: float, partition_cols, flag: str, key: str) -> DataFrame:
    """Flags the first round(share * n) rows of each partition in the MD5 order of ``salt:key``."""
    hexcol = f"_{flag}_hex"
    ranked = exact_rank(df.withColumn(hexcol, md5_key(key, salt)), hexcol, partition_cols, f"_{flag}_rank")
    sizes = ranked.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias(f"_{flag}_n")) if partition_cols else \
        ranked.agg(F.count(F.lit(1)).alias(f"_{flag}_n"))
    quota = F.round(F.col(f"_{flag}_n") * F.lit(share))
    if partition_cols:
        # one row per partition value (for price strata at most ten)
        out = ranked.join(F.broadcast(sizes), list(partition_cols))
    else:
        k = "_quota_key"
        out = ranked.withColumn(k, F.lit(1)).join(F.broadcast(sizes.withColumn(k, F.lit(1))), k).drop(k)
    return out.withColumn(flag, F.col(f"_{flag}_rank") <= quota).drop(hexcol, f"_{flag}_rank", f"_{flag}_n")


def stratified_split(df: DataFrame, test_size: float = 0.2, val_share: float = 0.25,
                     seed: int = C.RANDOM_SEED, key: str = "id", price_col: str = "price") -> DataFrame:
    """Adds ``stratum`` and ``split`` ('train', 'validation', 'test'), stratified by price decile.

    Test takes round(test_size * n) rows per stratum; validation takes
    round(val_share * rest) of the remaining rows; train keeps the others.
    """
    s = add_price_strata(df, price_col)
    s = _quota_flag(s, f"{seed}", test_size, ["stratum"], "_is_test", key)
    s = s.persist(StorageLevel.MEMORY_AND_DISK)
    rest = s.filter(~F.col("_is_test"))
    rest = _quota_flag(rest, f"{seed}:validation", val_share, ["stratum"], "_is_val", key)
    test = s.filter(F.col("_is_test")).withColumn("split", F.lit("test"))
    rest = rest.withColumn("split", F.when(F.col("_is_val"), "validation").otherwise("train")).drop("_is_val")
    return test.unionByName(rest).drop("_is_test")


def calibration_carve(train: DataFrame, calib_size: float = 0.2, seed: int = C.RANDOM_SEED,
                      key: str = "id") -> DataFrame:
    """Adds ``role``: 'calib' for round(calib_size * n) rows in MD5 order, else 'fit' (unstratified)."""
    flagged = _quota_flag(train, f"{seed}:calibration", calib_size, [], "_is_calib", key)
    return flagged.withColumn("role", F.when(F.col("_is_calib"), "calib").otherwise("fit")).drop("_is_calib")


def kfold_assignment(df: DataFrame, k: int = 5, seed: int = C.RANDOM_SEED, key: str = "id",
                     fold_col: str = "fold") -> DataFrame:
    """Adds ``fold`` in 0..k-1: (rank - 1) mod k in MD5 order, so fold sizes differ by at most one."""
    hexcol = "_fold_hex"
    ranked = exact_rank(df.withColumn(hexcol, md5_key(key, f"{seed}:fold")), hexcol, (), "_fold_rank")
    return ranked.withColumn(fold_col, ((F.col("_fold_rank") - 1) % k).cast("int")).drop(hexcol, "_fold_rank")


def deterministic_sample(df: DataFrame, n: int = 40000, salt: str = "42", key: str = "id") -> DataFrame:
    """The first n rows in ascending hex MD5 of ``salt:key`` (all rows if fewer)."""
    rows = cut_lineage(df)
    total, order = rows.count(), md5_key(key, salt)
    # the keys are spread evenly, so about n rows lie below this share of them, and only these are sorted
    share = (n + 6 * n ** 0.5 + 10) / max(total, 1)
    while share < 1 and rows.where(unit_from_hex(order) < share).count() < n:
        share *= 2
    return rows.where(unit_from_hex(order) < share).orderBy(order).limit(n)


def id_mod_holdout(df: DataFrame, modulus: int = 5, key: str = "id") -> DataFrame:
    """Adds ``is_train``: key mod ``modulus`` is not 0 (a fixed, key-based train/test split)."""
    return df.withColumn("is_train", (F.col(key) % modulus) != 0)


def id_fold(key: str = "id", modulus: int = 5, k: int = 5):
    """Fold floor(key / modulus) mod k, the fold scheme that pairs with ``id_mod_holdout``."""
    return (F.floor(F.col(key) / modulus) % k).cast("int")
