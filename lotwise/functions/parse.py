"""Parsing of raw text fields into typed columns; bad values become null, never errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of raw text fields.
WHITESPACE = " \t\r\n"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# ISO-8601 date-time with a UTC offset (+hhmm, +hh:mm or Z).
ISO_OFFSET_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:?\d{2}|Z)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim spaces, tabs and newlines from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def norm_text(c) -> Column:
    """Trimmed and lower-cased text; blanks stay blank, null stays null."""
    return F.lower(strip_ws(c))


def is_blank(c) -> Column:
    """True for non-null text that is empty after trimming."""
    return strip_ws(c) == F.lit("")


def is_missing_or_blank(c) -> Column:
    return _col(c).isNull() | is_blank(c)


def parse_decimal(c) -> Column:
    """Text to double after trimming; anything that is not a decimal number is null."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_offset_timestamp(c) -> Column:
    """ISO-8601 text with an offset to a timestamp (an instant); anything else is null."""
    t = strip_ws(c)
    return F.when(t.rlike(ISO_OFFSET_TS_PATTERN), F.try_to_timestamp(t))


def nan_to_null(c) -> Column:
    """NaN becomes null so that aggregates skip it and sorts do not put it last."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone is."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_year(ts) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(utc_date(ts))
