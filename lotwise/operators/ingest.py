"""Checks and views of the raw delivery: quarantine, site directory check, re-posts, hot regions,
and the current (latest) delivered price scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.parse import norm_text, parse_decimal, parse_offset_timestamp, strip_ws
from lotwise.functions.stats import quantiles
from lotwise.operators.clean import DEFAULT_RULES, CleaningRules, has_vin, parse_posts, passing_rows

QUARANTINE_FIELDS = ("price", "year", "odometer", "posting_date")


def _present(c: str):
    return F.col(c).isNotNull() & (strip_ws(c) != "")


def parse_failures(raw: DataFrame) -> DataFrame:
    """Adds ``failed_fields``: comma-separated fields that are present but do not parse (or null)."""
    fails = [
        F.when(_present(c) & (parse_offset_timestamp(c) if c == "posting_date" else parse_decimal(c)).isNull(), F.lit(c))
        for c in QUARANTINE_FIELDS
    ]
    joined = F.concat_ws(",", *fails)
    return raw.withColumn("failed_fields", F.when(joined != "", joined))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with raw fields and failed_fields, rows without any failure)."""
    checked = parse_failures(raw)
    bad = checked.filter(F.col("failed_fields").isNotNull()).select("id", *QUARANTINE_FIELDS, "failed_fields")
    good = checked.filter(F.col("failed_fields").isNull()).drop("failed_fields")
    return bad, good


def raw_parse_quarantine(raw: DataFrame) -> DataFrame:
    return split_quarantine(raw)[0]


def region_site_check(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Posts whose region is not in the site directory or whose state disagrees with it."""
    posts = raw.select("id", norm_text("region").alias("region"), norm_text("state").alias("state"))
    directory = sites.select(norm_text("region").alias("region"), norm_text("state").alias("site_state")) \
                     .dropDuplicates(["region"])
    # the directory is a fixed, small table (a few hundred sites): broadcasting it keeps the hot
    # region's posts spread over all map tasks instead of one join partition
    j = posts.join(F.broadcast(directory.withColumn("_known", F.lit(True))), "region", "left")
    issue = (F.when(F.col("_known").isNull(), "unknown_region")
             .when(F.col("state").isNull() | (F.col("state") != F.col("site_state")), "state_mismatch"))
    return (j.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .groupBy("region", "state", "issue")
            .agg(F.count(F.lit(1)).alias("posts"), F.min("id").alias("first_id")))


def repost_chains(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Vehicles posted under two or more ids: first and last post and price change.

    Rows that pass the cleaning row rules, exact repeats once, grouped by raw
    VIN or else by the normalised fingerprint.
    """
    rows = passing_rows(parse_posts(raw, rules), rules).dropDuplicates(["id"])
    hv = has_vin()
    keyed = rows.select(
        F.when(hv, "vin").otherwise("fingerprint").alias("kind"),
        F.when(hv, F.col("VIN")).alias("k_vin"),
        *[F.when(~hv, F.col(c)).alias(f"k_{c}") for c in ("manufacturer", "model", "price", "odometer")],
        F.struct("scraped_at", "id", "price").alias("post"))
    g = keyed.groupBy("kind", "k_vin", "k_manufacturer", "k_model", "k_price", "k_odometer").agg(
        F.count(F.lit(1)).alias("posts"), F.min("post").alias("first"), F.max("post").alias("last"))
    return g.filter(F.col("posts") >= 2).select(
        "kind", F.col("first.id").alias("first_id"), F.col("last.id").alias("last_id"), "posts",
        F.col("first.price").alias("price_first"), F.col("last.price").alias("price_last"))


def hot_region_price_profile(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Price quantiles per region of raw posts (repeats once), kept prices only.

    The quantile aggregate combines map-side, so the region holding a tenth
    of all posts arrives at its reducer as one partial map per task.
    """
    p = parse_posts(raw, rules).dropDuplicates(["id"])
    kept = F.when(F.col("price").between(rules.price_min, rules.price_max), F.col("price"))
    agg = p.groupBy("region").agg(F.count(F.lit(1)).alias("posts"), F.count(kept).alias("priced"),
                                  quantiles(kept, (0.1, 0.5, 0.9)).alias("q"))
    return agg.filter(F.col("priced") > 0).select(
        "region", "posts", "priced", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"))


SCORE_COLUMNS = ("post_id", "model_name", "role", "pred_log", "lower_log", "upper_log", "scored_at")


def latest_price_scores(scores: DataFrame) -> DataFrame:
    """The current score per (post, model): latest scored_at, then larger pred_log (nulls last).

    ``max(struct(...))`` picks the row in one map-side-combined aggregation.
    """
    pick = F.max(F.struct("scored_at", F.col("pred_log").isNotNull().alias("_has_pred"), "pred_log",
                          "role", "lower_log", "upper_log"))
    g = scores.groupBy("post_id", "model_name").agg(pick.alias("s"))
    return g.select("post_id", "model_name", "s.role", "s.pred_log", "s.lower_log", "s.upper_log", "s.scored_at")
