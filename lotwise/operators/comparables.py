"""Market value of listings: the median price of comparable ones, without forming pairs.

The comparables of a listing lie in a window: one make and model, a few model
years, a range of odometers.  Sorted by year and odometer, such a window is one
run of rows per year.  A wavelet matrix over the prices in that order finds the
n-th smallest price of any set of runs in as many steps as prices have bits, so
work grows with the number of listings, not with the pairs among them.

A model with very many listings is cut into cells of years and odometers; each
cell also gets the listings just outside that its own ones are compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.batches import group_starts, whole_groups
from lotwise.functions.parse import is_blank
from lotwise.operators.clean import CLEANED_SQL_CTE

# Models with more listings than this are cut into cells.
DENSE_MODEL_ROWS = 200_000
ROWS_AT_ONCE = 500_000
_GROUP = ["manufacturer", "model", "year_cell", "odometer_cell"]


class OrderedRuns:
    """Answers which value is the n-th smallest in given runs of an array, for many questions at once."""

    def __init__(self, values: np.ndarray):
        self.distinct, codes = np.unique(values, return_inverse=True)
        self.levels = []
        for bit in reversed(range(max(1, (len(self.distinct) - 1).bit_length()))):
            ones = (codes >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~ones)))))
            codes = np.concatenate((codes[~ones], codes[ones]))

    def nth(self, starts: np.ndarray, stops: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller or equal ones before it; question i asks about the runs ``starts[:, i]`` to ``stops[:, i]``."""
        code = np.zeros(len(n), np.int64)
        for bit, zeros in self.levels:
            first, last = zeros[starts], zeros[stops]
            small = (last - first).sum(axis=0)
            above = n >= small
            n = n - np.where(above, small, 0)
            starts = np.where(above, zeros[-1] + starts - first, first)
            stops = np.where(above, zeros[-1] + stops - last, last)
            code |= above.astype(np.int64) << bit
        return self.distinct[code]


def comparable_medians(group: np.ndarray, year: np.ndarray, odometer: np.ndarray, price: np.ndarray, asked: np.ndarray,
                       years: int, miles: float) -> tuple[np.ndarray, np.ndarray]:
    """Number and median price of the others comparable to each row of ``asked``; NaN without any.

    Rows are sorted by group, year and odometer.
    """
    places, rank = np.unique(odometer, return_inverse=True)
    span = len(places) + 1
    low_year, year_span = year.min() - years, year.max() - year.min() + 2 * years + 1
    run = (group * year_span + year - low_year) * span
    key = run + rank
    around = run[asked] + np.arange(-years, years + 1)[:, None] * span
    starts = np.searchsorted(key, around + np.searchsorted(places, odometer[asked] - miles, "left"))
    stops = np.searchsorted(key, around + np.searchsorted(places, odometer[asked] + miles, "right"))
    others = (stops - starts).sum(axis=0) - 1
    runs = OrderedRuns(price)

    def nth_other(n: np.ndarray) -> np.ndarray:
        """The n-th smallest price without the row's own."""
        n = np.clip(n, 0, np.maximum(others - 1, 0))
        found, following = runs.nth(starts, stops, n), runs.nth(starts, stops, np.minimum(n + 1, others))
        return np.where(found < price[asked], found, following)

    median = (nth_other((others - 1) // 2) + nth_other(others // 2)) / 2
    return others, np.where(others > 0, median, np.nan)


def _cells(value: Column, width: Column, reach: float) -> Column:
    """The cells of ``width`` that ``value`` is in or within ``reach`` of."""
    return F.sequence(F.floor((value - reach) / width), F.floor((value + reach) / width))


def value_by_comparables(listings: DataFrame, years: int = 1, miles: float = 20_000.0, dense_rows: int = DENSE_MODEL_ROWS) -> DataFrame:
    """``id``, ``comparables``, ``market_price`` and ``below_market_pct`` of every listing.

    Comparable are all other listings of the same make and model whose years are
    at most ``years`` and whose odometers at most ``miles`` apart.  Listings with a null or blank model,
    or a null among make, year, odometer and price, have none and are none.  Both values are null without comparables.
    """
    rows = listings.select("id", "manufacturer", "model", F.col("year").cast("long").alias("year"), F.col("odometer").cast("double").alias("odometer"),
                           F.col("price").cast("double").alias("price"))
    complete = F.lit(True)
    for c in ("manufacturer", "model", "year", "odometer", "price"):
        complete = complete & F.col(c).isNotNull()
    known = complete & ~F.coalesce(is_blank(F.col("model")), F.lit(True))
    sold = rows.where(known)
    # at most one row per ``dense_rows`` listings
    dense = sold.groupBy("manufacturer", "model").count().where(F.col("count") > dense_rows).select("manufacturer", "model", F.lit(True).alias("dense"))
    marked = sold.join(F.broadcast(dense), ["manufacturer", "model"], "left")
    year_width, mile_width = F.lit(2 * years + 1), F.lit(2.0 * miles + 1)
    one = F.array(F.lit(0).cast("long"))
    own = F.col("dense").isNull() | ((F.col("year_cell") == F.floor(F.col("year") / year_width)) & (F.col("odometer_cell") == F.floor(F.col("odometer") / mile_width)))
    dealt = (marked.withColumn("year_cell", F.explode(F.when(F.col("dense"), _cells(F.col("year"), year_width, years)).otherwise(one)))
             .withColumn("odometer_cell", F.explode(F.when(F.col("dense"), _cells(F.col("odometer"), mile_width, miles)).otherwise(one)))
             .select("id", *_GROUP, "year", "odometer", "price", own.alias("own")))

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, _GROUP, ROWS_AT_ONCE):
            asked = np.flatnonzero(table["own"].to_numpy())
            if not len(asked):
                continue
            group = np.cumsum(group_starts(table, _GROUP))
            count, median = comparable_medians(group, *(table[c].to_numpy() for c in ("year", "odometer", "price")), asked, years, miles)
            yield pa.RecordBatch.from_arrays(
                [table["id"].combine_chunks().take(pa.array(asked)), pa.array(count), pa.array(median, from_pandas=True), table["price"].combine_chunks().take(pa.array(asked))],
                ["id", "comparables", "market_price", "price"])

    id_type = rows.schema["id"].dataType.simpleString()
    valued = (dealt.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "year", "odometer")
              .mapInArrow(of_task, f"id {id_type}, comparables long, market_price double, price double"))
    without = rows.where(~known).select("id", F.lit(0).cast("long").alias("comparables"), F.lit(None).cast("double").alias("market_price"), "price")
    below = 100.0 * (F.col("market_price") - F.col("price")) / F.col("market_price")
    return valued.unionByName(without).select("id", "comparables", "market_price", below.alias("below_market_pct"))


# Reference SQL (DuckDB) over a view ``vehicle_posts``; it forms all pairs, so it suits small tables only.
COMPARABLE_LISTING_SQL = "WITH " + CLEANED_SQL_CTE + """
SELECT a.id, count(b.id) AS comparables, median(b.price) AS market_price,
       100 * (median(b.price) - any_value(a.price)) / median(b.price) AS below_market_pct
FROM cleaned a LEFT JOIN cleaned b
  ON a.manufacturer = b.manufacturer AND a.model = b.model AND trim(a.model, ' ' || chr(9) || chr(13) || chr(10)) <> '' AND a.id <> b.id
 AND abs(a.year - b.year) <= 1 AND abs(a.odometer - b.odometer) <= 20000
GROUP BY a.id"""
