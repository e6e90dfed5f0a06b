"""Column expressions over texts that several text operators share; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than the space and the control characters tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def shingle_hashes(words: Column, k: int) -> Column:
    """64-bit hashes of every ``k`` consecutive words; empty where there are fewer words."""
    return let(words, lambda w: F.when(
        F.size(w) >= k,
        F.transform(F.sequence(F.lit(0), F.size(w) - k),
                    lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(k)])),
    ).otherwise(F.array().cast("array<bigint>")))
