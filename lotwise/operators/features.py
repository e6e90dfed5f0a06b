"""Row-wise model features of cleaned listings: numeric features and text features.

All features are stateless column expressions, so they run inside the scan's
code-generated stage, need no shuffle, and work unchanged on a streaming frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.functions.parse import utc_year
from lotwise.functions.text import (
    EQUIPMENT_PHRASES, TRIM_LUXURY_PHRASES, distinct_mentions, lowered_text, mentions_any,
    text_or_empty,
)

NUMERIC_FEATURE_COLUMNS = ("age", "mileage_per_year", "log_price", "log_odometer", "cylinders_num")
TEXT_FEATURE_COLUMNS = ("desc_trim_luxury", "desc_equip_count", "desc_len_log")


def age_expr(reference_year: int = C.REFERENCE_YEAR, age_min: int = C.AGE_MIN):
    """UTC posting year (or the reference year when unknown) minus model year, at least ``age_min``.

    The reference year replaces today's date on purpose: features must not
    change with the day the job runs.
    """
    posting_year = F.coalesce(utc_year("posting_date"), F.lit(reference_year))
    return F.greatest(F.lit(age_min), posting_year - F.col("year")).cast("int")


def cylinders_number(c="cylinders"):
    """First run of digits as a double ('6 cylinders' -> 6.0); null when there is none."""
    digits = F.regexp_extract(F.col(c), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("double"))


def add_listing_features(df: DataFrame, reference_year: int = C.REFERENCE_YEAR,
                         age_min: int = C.AGE_MIN) -> DataFrame:
    """Adds age, mileage_per_year, log_price, log_odometer and cylinders_num."""
    with_age = df.withColumn("age", age_expr(reference_year, age_min))
    return with_age.select(
        "*",
        (F.col("odometer") / F.col("age")).alias("mileage_per_year"),
        F.log1p("price").alias("log_price"),
        F.log1p("odometer").alias("log_odometer"),
        cylinders_number().alias("cylinders_num"),
    )


def add_description_features(df: DataFrame, text_col: str = "description",
                             trim_phrases=TRIM_LUXURY_PHRASES, equipment_phrases=EQUIPMENT_PHRASES,
                             drop_text: bool = False) -> DataFrame:
    """Adds desc_trim_luxury, desc_equip_count and desc_len_log.

    Matching is case-insensitive and word-bounded; a null text counts as
    empty.  The length is in Unicode code points of the untouched text.
    """
    low = lowered_text(text_col)
    out = df.select(
        "*",
        mentions_any(low, trim_phrases).cast("int").alias("desc_trim_luxury"),
        distinct_mentions(low, equipment_phrases).cast("int").alias("desc_equip_count"),
        F.log1p(F.length(text_or_empty(text_col))).alias("desc_len_log"),
    )
    if drop_text and text_col in df.columns:
        out = out.drop(text_col)
    return out


def listing_features(cleaned: DataFrame) -> DataFrame:
    """Numeric features per cleaned listing (id plus the five feature columns)."""
    return add_listing_features(cleaned).select("id", *NUMERIC_FEATURE_COLUMNS)


def description_keyword_features(cleaned: DataFrame) -> DataFrame:
    """Text features per cleaned listing (id plus the three text features)."""
    return add_description_features(cleaned).select("id", *TEXT_FEATURE_COLUMNS)
