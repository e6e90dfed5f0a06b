"""Do two tables hold the same rows?  Told by sums of row hashes: one pass over each, no join, any order of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TablesDiffer(Exception):
    """A rebuilt table doesn't hold the rows of the stored one."""


def row_hash(columns: list[str], seed: int) -> Column:
    """64-bit hash of a row; a null is told from any value and from a null in another column."""
    marked = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit(seed), *marked).cast("decimal(20,0)")


def table_alignment(rebuilt: DataFrame, stored: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """Per value of ``by`` (null included): rows of both tables, and whether they are the same, each equally often.

    Equal tables always count as aligned; others could only by a chance of about one in 2 ** 128.
    """
    both = reduce(DataFrame.unionByName, [t.select(by, *[c for c in columns if c != by], F.lit(side).alias("_side")) for t, side in ((rebuilt, 1), (stored, -1))])
    sums = both.groupBy(by).agg(F.count_if(F.col("_side") == 1).alias("rebuilt_rows"), F.count_if(F.col("_side") == -1).alias("stored_rows"),
                                *[F.sum(F.col("_side") * row_hash(columns, seed)).alias(f"_sum{seed}") for seed in (1, 2)])
    same = (F.col("rebuilt_rows") == F.col("stored_rows")) & (F.col("_sum1") == 0) & (F.col("_sum2") == 0)
    return sums.select(by, "rebuilt_rows", "stored_rows", same.alias("aligned"))


def require_aligned(report: DataFrame) -> None:
    """Stop here, with the groups that differ, unless all are aligned; jobs that need the table run after this."""
    bad = report.where(~F.col("aligned")).orderBy(report.columns[0]).limit(20).collect()
    if bad:
        raise TablesDiffer(", ".join(f"{r[0]}: {r['rebuilt_rows']} rebuilt, {r['stored_rows']} stored" for r in bad))
