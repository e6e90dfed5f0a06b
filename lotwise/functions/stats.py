"""Aggregate expressions shared by the profiling and evaluation operators.

Exact quantiles use Spark's ``percentile`` (linear interpolation between order
statistics, the same definition as pandas and DuckDB's ``quantile_cont``).  It
keeps a value -> count map per group, which is small for heaped, bounded
fields such as price or odometer.  For continuous values over many rows use
``lotwise.operators.quantiles``, which holds no such map.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROX_ACCURACY = 10000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quantile(c, q: float, exact: bool = True) -> Column:
    if exact:
        return F.percentile(_col(c), F.lit(q))
    return F.percentile_approx(_col(c), F.lit(q), F.lit(APPROX_ACCURACY))


def quantiles(c, qs, exact: bool = True) -> Column:
    """Array of quantiles at the given levels."""
    arr = F.array(*[F.lit(float(q)) for q in qs])
    if exact:
        return F.percentile(_col(c), arr)
    return F.percentile_approx(_col(c), arr, F.lit(APPROX_ACCURACY))


def median(c, exact: bool = True) -> Column:
    return quantile(c, 0.5, exact)


def adjusted_skewness(c) -> Column:
    """Adjusted Fisher-Pearson skewness g1*sqrt(n(n-1))/(n-2); null if n < 3 or no spread."""
    x = _col(c)
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    return F.when((n >= 3) & (F.var_pop(x) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def sample_std(c) -> Column:
    """Sample standard deviation (n-1); null when fewer than two values."""
    x = _col(c)
    return F.when(F.count(x) >= 2, F.stddev_samp(x))


def mean_bool(cond: Column) -> Column:
    return F.avg(cond.cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (0 on empty input)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")
