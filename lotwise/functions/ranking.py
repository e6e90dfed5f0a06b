"""Deterministic pseudo-random order and exact ranks without a single-task sort.

Splits, folds and samples need "the first k rows of a fixed pseudo-random
order".  A plain ``row_number()`` over a whole table (or over a price decile)
sorts all of it in one task.  Here the order key is a uniform value from an
MD5 hash; rows are cut into many hash buckets, ranked inside each bucket, and
shifted by the count of all rows in earlier buckets.  The result is the exact
global rank, computed by many tasks of bounded size.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import cut_lineage

# Hex digits of the MD5 used for the uniform value (52 bits fit a double exactly).
_HEX_DIGITS = 13
ROWS_PER_BUCKET = 500_000


def md5_key(key, salt: str) -> Column:
    """Lower-case hex MD5 of ``salt + ':' + key`` (key as decimal text)."""
    col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{salt}:"), col.cast("string")))


def unit_from_hex(hex_col: Column) -> Column:
    """Uniform value in [0, 1) from the leading hex digits; monotone in the hex text."""
    return F.conv(F.substring(hex_col, 1, _HEX_DIGITS), 16, 10).cast("double") / float(16 ** _HEX_DIGITS)


def exact_rank(df: DataFrame, order_hex: str, partition_cols=(), rank_col: str = "rank",
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add the exact 1-based rank of each row by ``order_hex`` (ascending) within ``partition_cols``.

    ``order_hex`` names a column of distinct hex strings (an MD5 per row).
    Partition columns must not be null.
    """
    pcols = list(partition_cols)
    # the input feeds a count, the ranking window and the bucket counts: compute it once
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = src.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    b = "_rank_bucket"
    with_bucket = src.withColumn(b, F.least(F.floor(unit_from_hex(F.col(order_hex)) * buckets),
                                            F.lit(buckets - 1)).cast("int"))
    within = Window.partitionBy(*pcols, b).orderBy(F.col(order_hex))
    ranked = with_bucket.withColumn("_rank_in_bucket", F.row_number().over(within))
    counts = with_bucket.groupBy(*pcols, b).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*pcols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*pcols, b, F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0))
                            .alias("_rank_offset"))
    out = (ranked.join(offsets, on=[*pcols, b], how="inner")
           .withColumn(rank_col, (F.col("_rank_offset") + F.col("_rank_in_bucket")).cast("long"))
           .drop(b, "_rank_in_bucket", "_rank_offset"))
    # The plan above reads its input twice; chained ranks (split, then carve,
    # then folds) would double the plan at every step.  Writing the ranked
    # rows to the checkpoint folder keeps every later plan flat.
    out = cut_lineage(out)
    src.unpersist()
    return out
