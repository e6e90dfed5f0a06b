"""Exact quantiles of continuous values without gathering them in one task.

Spark's ``percentile`` keeps one map entry per distinct value, about one per row
for residuals or interval widths.  Here approximate quantiles first bracket the
wanted rank, one count says how many rows lie below and inside the bracket, and
brackets shrink until few enough rows are left for ``percentile`` to finish.
Each step is one aggregation with bounded state; input is read once per step, so
store it first if it is costly to compute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one task may hold at the end; several times the accuracy below, as brackets rely on it.
ROWS_AT_ONCE = 100_000
ACCURACY = 10_000


@dataclass
class _Bracket:
    """Rows of one column between ``low`` and ``high``, ``below`` rows being smaller."""

    value: Column
    place: float
    low: float
    high: float
    below: int
    inside: int

    def rows(self, low: float, high: float) -> Column:
        return F.when(self.value.between(F.lit(low), F.lit(high)), self.value)


def exact_quantiles(df: DataFrame, wanted: dict[str, tuple[Column, float]],
                    rows_at_once: int = ROWS_AT_ONCE) -> dict[str, float | None]:
    """Quantile (linear interpolation, nulls skipped) per name of ``wanted``: (value, level between 0 and 1).

    A value without any row that isn't null has the quantile None.
    """
    if not wanted:
        return {}
    names = list(wanted)
    values = df.select(*[wanted[n][0].cast("double").alias(f"v{i}") for i, n in enumerate(names)])
    first = values.agg(*[f(f"v{i}").alias(f"{f.__name__}{i}") for i in range(len(names)) for f in (F.count, F.min, F.max)]).first()
    brackets = {
        n: _Bracket(F.col(f"v{i}"), wanted[n][1] * (first[f"count{i}"] - 1), first[f"min{i}"], first[f"max{i}"], 0, first[f"count{i}"])
        for i, n in enumerate(names) if first[f"count{i}"]}
    total = {n: b.inside for n, b in brackets.items()}

    wide = {n: b for n, b in brackets.items() if b.inside > rows_at_once and b.low < b.high}
    while wide:
        around = []
        for b in wide.values():
            share = (b.place - b.below) / b.inside
            levels = F.array(F.lit(max(0.0, share - 2 / ACCURACY)), F.lit(min(1.0, share + 2 / ACCURACY)))
            around.append(F.percentile_approx(b.rows(b.low, b.high), levels, F.lit(ACCURACY)))
        ends = values.agg(*around).first()
        counts = values.agg(*[c for b, (low, high) in zip(wide.values(), ends) for c in (
            F.count(F.when(b.value < F.lit(low), 1)), F.count(b.rows(low, high)))]).first()
        narrower = {}
        for i, (n, b) in enumerate(wide.items()):
            below, inside = counts[2 * i], counts[2 * i + 1]
            holds = below <= b.place and min(int(b.place) + 2, total[n]) <= below + inside
            if holds and inside < b.inside:
                (b.low, b.high), b.below, b.inside = ends[i], below, inside
                if inside > rows_at_once and b.low < b.high:
                    narrower[n] = b
        wide = narrower  # a bracket that can't shrink holds few distinct values

    def level(n: str, b: _Bracket) -> float:
        if b.inside == total[n]:
            return wanted[n][1]
        return min(1.0, max(0.0, (b.place - b.below) / max(1, b.inside - 1)))

    if not brackets:
        return dict.fromkeys(names)
    found = values.agg(*[F.percentile(b.rows(b.low, b.high), F.lit(level(n, b))) for n, b in brackets.items()]).first()
    return dict.fromkeys(names) | dict(zip(brackets, found))


def median_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, median_<value>``: exact median per group, for a column with a few groups only."""
    groups = [r[0] for r in df.select(group).where(F.col(group).isNotNull()).distinct().collect()]
    medians = exact_quantiles(df, {g: (F.when(F.col(group) == F.lit(g), F.col(value)), 0.5) for g in groups})
    return df.sparkSession.createDataFrame(
        list(medians.items()), f"{group} {df.schema[group].dataType.simpleString()}, median_{value} double")


def one_row(df: DataFrame, **values) -> DataFrame:
    """A frame with one row of the given numbers, or arrays of numbers."""
    def literal(v) -> Column:
        if isinstance(v, (list, tuple)):
            return F.array(*[literal(x) for x in v])
        return F.lit(v) if isinstance(v, int) else F.lit(v).cast("double")
    return df.sparkSession.range(1).select(*[literal(v).alias(k) for k, v in values.items()])
