"""Cleaning of raw posts: parse, normalise, row rules, two-stage deduplication, funnel.

Order matters and is kept: the row rules run before deduplication (so a post
that fails a rule never hides a later copy of the same vehicle), and the
core-column check runs after it (so a first post with no make still claims its
VIN).  Deduplication keeps the first post per key in (scraped_at, id) order.

Deduplication is one aggregation, not a window: every column of the first post
is a ``min_by`` over (scraped_at, id), which Spark combines map-side before the
shuffle.  A hot key - a shared placeholder VIN, or thousands of posts with no
make and model - therefore reaches its reducer as one partial row per map task
instead of as all of its rows, and a column that the query doesn't use is
neither read nor shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.functions.parse import (
    is_blank, nan_to_null, norm_text, parse_decimal, parse_offset_timestamp,
)
from lotwise.functions.stats import count_if

# Columns of the cleaned listing table, in order.
CLEAN_COLUMNS = (
    "id", "region", "price", "year", "manufacturer", "model", "condition", "cylinders", "fuel",
    "odometer", "title_status", "transmission", "VIN", "drive", "size", "type", "paint_color",
    "description", "state", "lat", "long", "posting_date",
)

FUNNEL_STAGES = (
    "raw", "price_range", "year_range", "odometer_range", "title_status",
    "vin_dedup", "fingerprint_dedup", "core_not_null",
)


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning job; defaults are the marketplace's standard rules."""

    price_min: float = C.PRICE_MIN
    price_max: float = C.PRICE_MAX
    year_min: float = C.YEAR_MIN
    year_max: float = C.YEAR_MAX
    odometer_min: float = C.ODOMETER_MIN
    odometer_max: float = C.ODOMETER_MAX
    valid_title_status: tuple = C.VALID_TITLE_STATUS
    core_columns: tuple = C.CORE_COLUMNS
    text_columns: tuple = field(default=C.NORMALISED_TEXT_COLUMNS)


DEFAULT_RULES = CleaningRules()


def parse_posts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Typed, normalised view of raw posts (one row per raw row, repeats kept).

    Adds ``year_value`` (the parsed year as a double, used by the year rule)
    and keeps ``scraped_at`` for arrival order.
    """
    cols = set(raw.columns)
    out = []
    for name in CLEAN_COLUMNS:
        if name not in cols:
            out.append(F.lit(None).cast("double" if name in ("lat", "long") else "string").alias(name))
        elif name in rules.text_columns:
            out.append(norm_text(name).alias(name))
        elif name in ("price", "odometer"):
            out.append(parse_decimal(name).alias(name))
        elif name == "year":
            out.append(parse_decimal("year").try_cast("int").alias("year"))
        elif name in ("lat", "long"):
            out.append(nan_to_null(name).alias(name))
        elif name == "posting_date":
            out.append(parse_offset_timestamp("posting_date").alias("posting_date"))
        else:
            out.append(F.col(name))
    out.append(parse_decimal("year").alias("year_value"))
    out.append(F.col("scraped_at"))
    return raw.select(*out)


def rule_flags(parsed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Adds one boolean per row rule (never null): price, year, odometer, title."""
    titles = [t.lower() for t in rules.valid_title_status]
    return parsed.select(
        "*",
        F.coalesce(F.col("price").between(rules.price_min, rules.price_max), F.lit(False)).alias("ok_price"),
        F.coalesce(F.col("year_value").between(rules.year_min, rules.year_max), F.lit(False)).alias("ok_year"),
        F.coalesce(F.col("odometer").between(rules.odometer_min, rules.odometer_max), F.lit(False))
        .alias("ok_odometer"),
        (F.col("title_status").isNull() | F.col("title_status").isin(*titles)).alias("ok_title"),
    )


def passing_rows(parsed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parsed rows that pass every row rule (before deduplication)."""
    flagged = rule_flags(parsed, rules)
    return flagged.filter("ok_price AND ok_year AND ok_odometer AND ok_title").drop(
        "ok_price", "ok_year", "ok_odometer", "ok_title")


def has_vin(vin_col="VIN"):
    """A usable VIN: non-null and not blank after trimming (the raw text is the key)."""
    v = F.col(vin_col)
    return v.isNotNull() & ~is_blank(v)


def vehicle_key() -> list:
    """The raw VIN for rows with a VIN, else the (manufacturer, model, price, odometer) fingerprint, nulls equal."""
    hv = has_vin()
    return [
        hv.alias("vin_row"),
        F.when(hv, F.col("VIN")).alias("k_vin"),
        F.when(~hv, F.col("manufacturer")).alias("k_make"),
        F.when(~hv, F.col("model")).alias("k_model"),
        F.when(~hv, F.col("price")).alias("k_price"),
        F.when(~hv, F.col("odometer")).alias("k_odometer"),
    ]


def dedup_groups(candidates: DataFrame, payload=CLEAN_COLUMNS) -> DataFrame:
    """One row per vehicle key with its row count and its whole first post.

    Columns: ``vin_row`` (bool), ``rows`` (posts in the group, repeats
    included) and ``first`` (struct of ``payload``, which starts with the id, of
    the first post by (scraped_at, id)).
    """
    return (candidates.groupBy(*vehicle_key())
            .agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct("scraped_at", *payload)).alias("first")))


def first_posts(candidates: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """First post per vehicle key, after the core-column check; keeps every column but the two of arrival and raw year."""
    columns = [c for c in candidates.columns if c not in ("scraped_at", "year_value")]
    arrival = F.struct("scraped_at", "id")
    out = (candidates.groupBy(*vehicle_key()).agg(*[F.min_by(c, arrival).alias(c) for c in columns])
           .select(*columns))
    for c in rules.core_columns:
        out = out.filter(F.col(c).isNotNull())
    return out


def clean_listings(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The cleaned listing table: one row per surviving post (columns ``CLEAN_COLUMNS``)."""
    return first_posts(passing_rows(parse_posts(raw, rules), rules), rules)


def _funnel_from_counts(raw_counts: DataFrame, group_counts: DataFrame) -> DataFrame:
    both = raw_counts.withColumn("_k", F.lit(1)).join(group_counts.withColumn("_k", F.lit(1)), "_k")
    stage_values = [
        F.col("n_raw"), F.col("n_price"), F.col("n_year"), F.col("n_odometer"), F.col("n_title"),
        F.col("vin_groups") + F.col("no_vin_rows"), F.col("vin_groups") + F.col("fp_groups"),
        F.col("n_final"),
    ]
    stages = F.array(*[
        F.struct(F.lit(i + 1).alias("stage_no"), F.lit(name).alias("stage"), v.cast("long").alias("rows_after"))
        for i, (name, v) in enumerate(zip(FUNNEL_STAGES, stage_values))
    ])
    rows = both.select(F.col("n_raw"), F.inline(stages))
    # eight rows: an unpartitioned window is fine here
    prev = F.lag("rows_after").over(Window.orderBy("stage_no"))
    return rows.select(
        F.col("stage_no").cast("int"), "stage", "rows_after",
        F.coalesce(prev - F.col("rows_after"), F.lit(0)).cast("long").alias("rows_removed"),
        F.when(F.col("n_raw") > 0, 100.0 * F.col("rows_after") / F.col("n_raw")).otherwise(0.0)
        .alias("retention_pct"),
    )


def cleaning_funnel_from(parsed: DataFrame, groups: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Funnel from already parsed rows and dedup groups (lets a job share them)."""
    f = rule_flags(parsed, rules)
    p, y, o, t = F.col("ok_price"), F.col("ok_year"), F.col("ok_odometer"), F.col("ok_title")
    raw_counts = f.agg(
        F.count(F.lit(1)).alias("n_raw"), count_if(p).alias("n_price"), count_if(p & y).alias("n_year"),
        count_if(p & y & o).alias("n_odometer"), count_if(p & y & o & t).alias("n_title"),
    )
    core_ok = F.lit(True)
    for c in rules.core_columns:
        core_ok = core_ok & F.col(f"first.{c}").isNotNull()
    group_counts = groups.agg(
        count_if(F.col("vin_row")).alias("vin_groups"),
        count_if(~F.col("vin_row")).alias("fp_groups"),
        F.coalesce(F.sum(F.when(~F.col("vin_row"), F.col("rows"))), F.lit(0)).alias("no_vin_rows"),
        count_if(core_ok).alias("n_final"),
    )
    return _funnel_from_counts(raw_counts, group_counts)


def cleaning_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per-stage retention: rows after each rule, rows removed, retention percent."""
    parsed = parse_posts(raw, rules)
    groups = dedup_groups(passing_rows(parsed, rules), ("id", *rules.core_columns))
    return cleaning_funnel_from(parsed, groups, rules)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view ``vehicle_posts``: states the same results
# in plain window-function form, for tests.
_WS = "(' ' || chr(9) || chr(13) || chr(10))"
_DEC = r"'^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'"
_TS = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:?\d{2}|Z)$'"


def _sql_norm(c: str) -> str:
    return f"lower(trim({c}, {_WS}))"


def _sql_dec(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}, {_WS}), {_DEC}) THEN TRY_CAST(trim({c}, {_WS}) AS DOUBLE) END"


_SQL_TEXT = ("manufacturer", "model", "condition", "cylinders", "fuel", "title_status",
             "transmission", "drive", "size", "type", "paint_color", "state", "region")

PARSED_POSTS_SQL_CTE = f"""
parsed AS (
  SELECT id, scraped_at, VIN, description, lat, long,
    {', '.join(f'{_sql_norm(c)} AS {c}' for c in _SQL_TEXT)},
    {_sql_dec('price')} AS price,
    {_sql_dec('odometer')} AS odometer,
    {_sql_dec('year')} AS year_value,
    TRY_CAST({_sql_dec('year')} AS INTEGER) AS year,
    CASE WHEN regexp_matches(trim(posting_date, {_WS}), {_TS})
         THEN timezone('UTC', TRY_CAST(trim(posting_date, {_WS}) AS TIMESTAMPTZ)) END AS posting_date
  FROM vehicle_posts
)"""

CLEANED_SQL_CTE = PARSED_POSTS_SQL_CTE + f""",
passing AS (
  SELECT *, (VIN IS NOT NULL AND trim(VIN, {_WS}) <> '') AS vin_row FROM parsed
  WHERE price BETWEEN 500 AND 150000 AND year_value BETWEEN 1970 AND 2022
    AND odometer BETWEEN 1 AND 500000 AND (title_status IS NULL OR title_status IN ('clean', 'rebuilt'))
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vin_row, CASE WHEN vin_row THEN VIN END,
      CASE WHEN NOT vin_row THEN manufacturer END, CASE WHEN NOT vin_row THEN model END,
      CASE WHEN NOT vin_row THEN price END, CASE WHEN NOT vin_row THEN odometer END
    ORDER BY scraped_at, id) AS rn
  FROM passing
),
cleaned AS (
  SELECT id, region, price, year, manufacturer, model, condition, cylinders, fuel, odometer,
         title_status, transmission, VIN, drive, size, type, paint_color, description, state,
         lat, long, posting_date
  FROM ranked WHERE rn = 1 AND manufacturer IS NOT NULL
)"""

CLEAN_LISTINGS_SQL = "WITH " + CLEANED_SQL_CTE + "\nSELECT * FROM cleaned"

CLEANING_FUNNEL_SQL = "WITH " + CLEANED_SQL_CTE + """,
counts AS (
  SELECT
    (SELECT count(*) FROM parsed) AS n_raw,
    (SELECT count(*) FROM parsed WHERE price BETWEEN 500 AND 150000) AS n_price,
    (SELECT count(*) FROM parsed WHERE price BETWEEN 500 AND 150000 AND year_value BETWEEN 1970 AND 2022) AS n_year,
    (SELECT count(*) FROM parsed WHERE price BETWEEN 500 AND 150000 AND year_value BETWEEN 1970 AND 2022
       AND odometer BETWEEN 1 AND 500000) AS n_odo,
    (SELECT count(*) FROM passing) AS n_title,
    (SELECT count(*) FROM ranked WHERE NOT vin_row OR rn = 1) AS n_vin,
    (SELECT count(*) FROM ranked WHERE rn = 1) AS n_fp,
    (SELECT count(*) FROM cleaned) AS n_final
),
stages AS (
  SELECT 1 AS stage_no, 'raw' AS stage, n_raw AS rows_after, n_raw FROM counts
  UNION ALL SELECT 2, 'price_range', n_price, n_raw FROM counts
  UNION ALL SELECT 3, 'year_range', n_year, n_raw FROM counts
  UNION ALL SELECT 4, 'odometer_range', n_odo, n_raw FROM counts
  UNION ALL SELECT 5, 'title_status', n_title, n_raw FROM counts
  UNION ALL SELECT 6, 'vin_dedup', n_vin, n_raw FROM counts
  UNION ALL SELECT 7, 'fingerprint_dedup', n_fp, n_raw FROM counts
  UNION ALL SELECT 8, 'core_not_null', n_final, n_raw FROM counts
)
SELECT stage_no, stage, rows_after,
       coalesce(lag(rows_after) OVER (ORDER BY stage_no) - rows_after, 0) AS rows_removed,
       CASE WHEN n_raw > 0 THEN 100.0 * rows_after / n_raw ELSE 0 END AS retention_pct
FROM stages"""
