"""Keyword matching on free text.

All matching runs inside the JVM as regular expressions, so it stays in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim phrases that mark a luxury or top trim level.
TRIM_LUXURY_PHRASES = (
    "denali", "platinum", "king ranch", "laramie", "lariat", "limited", "overland",
    "rubicon", "trailhawk", "trd", "z71", "big horn", "sahara", "touring", "premier",
    "reserve", "signature", "ultimate", "sr5", "xlt", "sport edition", "anniversary edition",
)

# Equipment phrases; a listing scores one point per distinct phrase present.
EQUIPMENT_PHRASES = (
    "leather", "sunroof", "moonroof", "navigation", "heated seats", "tow package",
    "backup camera", "bluetooth", "third row", "remote start", "panoramic",
    "premium sound", "keyless entry",
)

# Word characters for word bounds: letters, digits and underscore (Unicode aware).
_WORD = r"[\p{L}\p{N}_]"


def text_or_empty(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(""))


def lowered_text(c) -> Column:
    """Lower-cased text with null read as empty."""
    return F.lower(text_or_empty(c))


def word_bounded_pattern(phrases) -> str:
    """Regex matching any phrase as a whole word (phrases taken literally)."""
    alternation = "|".join(re.escape(p) for p in phrases)
    return f"(?<!{_WORD})(?:{alternation})(?!{_WORD})"


def literal_pattern(phrases) -> str:
    """Regex matching any phrase as a plain substring (no word bounds)."""
    return "(?:" + "|".join(re.escape(p) for p in phrases) + ")"


def mentions_any(lowered: Column, phrases, word_bounded: bool = True) -> Column:
    """True when the (already lower-cased) text mentions any phrase."""
    if not word_bounded:
        return lowered.rlike(literal_pattern(phrases))
    return _holds_any(lowered, phrases) & lowered.rlike(word_bounded_pattern(phrases))


def _holds_any(lowered: Column, phrases) -> Column:
    """True when the text has any phrase as a substring: far quicker to see than word bounds, and most texts have none."""
    return reduce(or_, [F.contains(lowered, F.lit(p)) for p in phrases], F.lit(False))


def distinct_mentions(lowered: Column, phrases) -> Column:
    """Number of distinct phrases that occur at least once, word-bounded."""
    total = F.lit(0)
    for p in phrases:
        total = total + mentions_any(lowered, [p]).cast("int")
    return total
