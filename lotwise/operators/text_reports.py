"""Reports on the description text: availability, keyword premium, junk rules, broad flags.

These are reports only: no rule here filters listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.parse import WHITESPACE
from lotwise.functions.stats import count_if, median, quantiles
from lotwise.functions.text import (
    EQUIPMENT_PHRASES, TRIM_LUXURY_PHRASES, lowered_text, mentions_any, word_bounded_pattern,
)
from lotwise.operators.features import add_description_features

# Words of the three candidate junk-listing rules.
WANTED_WORDS = ("wanted",)
WANTED_HEAD_CHARS = 200
VEHICLE_WORDS = ("car", "truck", "vehicle", "miles")
COMMERCIAL_WORDS = ("financing", "dealer", "we buy")


def description_availability(cleaned: DataFrame, text_col: str = "description") -> DataFrame:
    """Null, blank and usable text counts and code-point length percentiles of usable text."""
    t = F.col(text_col)
    blank = t.isNotNull() & (F.btrim(t, F.lit(WHITESPACE)) == "")
    usable = t.isNotNull() & ~blank
    agg = cleaned.agg(
        F.count(F.lit(1)).alias("rows"), count_if(t.isNull()).alias("null_rows"),
        count_if(blank).alias("blank_rows"), count_if(usable).alias("usable_rows"),
        quantiles(F.when(usable, F.length(t)), (0.1, 0.5, 0.9)).alias("q"))
    return agg.select("rows", "null_rows", "blank_rows", "usable_rows", F.col("q")[0].alias("len_p10"),
                      F.col("q")[1].alias("len_p50"), F.col("q")[2].alias("len_p90"))


def keyword_flag(df: DataFrame) -> DataFrame:
    """Adds ``keyword_flag``: the text mentions a trim or an equipment phrase."""
    if "desc_trim_luxury" not in df.columns:
        df = add_description_features(df)
    return df.withColumn("keyword_flag", (F.col("desc_trim_luxury") == 1) | (F.col("desc_equip_count") > 0))


def keyword_price_premium(flagged: DataFrame, group_cols=("manufacturer", "model", "year"),
                          min_rows: int = 20) -> DataFrame:
    """Within-group price premium of keyword listings, summarised over qualifying groups."""
    groups = (flagged.filter(F.col("model").isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("keyword_flag")).alias("n_flag"),
        median(F.when(F.col("keyword_flag"), F.col("price"))).alias("m_flag"),
        median(F.when(~F.col("keyword_flag"), F.col("price"))).alias("m_plain"))
        .filter((F.col("n") >= min_rows) & (F.col("n_flag") > 0) & (F.col("n_flag") < F.col("n"))))
    prem = groups.select((100.0 * (F.col("m_flag") / F.col("m_plain") - 1)).alias("premium_pct"))
    return prem.agg(F.count(F.lit(1)).alias("groups"),
                    quantiles("premium_pct", (0.25, 0.5, 0.75)).alias("q")).select(
        "groups", F.col("q")[0].alias("premium_p25"), F.col("q")[1].alias("premium_median"),
        F.col("q")[2].alias("premium_p75"))


def junk_rule_flags(cleaned: DataFrame, text_col: str = "description", wanted_words=WANTED_WORDS,
                    head_chars: int = WANTED_HEAD_CHARS, vehicle_words=VEHICLE_WORDS,
                    commercial_words=COMMERCIAL_WORDS) -> DataFrame:
    """Adds boolean columns ``wanted``, ``no_vehicle`` and ``commercial`` (candidate junk rules)."""
    low = lowered_text(text_col)
    return cleaned.select(
        "*",
        F.substring(low, 1, head_chars).rlike(word_bounded_pattern(wanted_words)).alias("wanted"),
        (F.col("model").isNull() & ~mentions_any(low, vehicle_words)).alias("no_vehicle"),
        mentions_any(low, commercial_words).alias("commercial"))


def junk_rule_report(cleaned: DataFrame, band=(50000, 150000)) -> DataFrame:
    """Matches, share, overlap, union and price profile of the junk rules; nothing is filtered."""
    f = junk_rule_flags(cleaned)
    rules = ("wanted", "no_vehicle", "commercial")
    union = F.col("wanted") | F.col("no_vehicle") | F.col("commercial")
    in_band = F.col("price").between(*band)
    exprs = [F.count(F.lit(1)).alias("_n")]
    for r in rules + ("union",):
        hit = union if r == "union" else F.col(r)
        exprs += [count_if(hit).alias(f"{r}__m"),
                  median(F.when(hit, F.col("price"))).alias(f"{r}__mf"),
                  median(F.when(~hit, F.col("price"))).alias(f"{r}__mu"),
                  count_if(hit & in_band).alias(f"{r}__reach")]
        if r != "union":
            others = [F.col(o) for o in rules if o != r]
            exprs.append(count_if(hit & (others[0] | others[1])).alias(f"{r}__ov"))
    agg = f.agg(*exprs)
    structs = [F.struct(
        F.lit(r).alias("rule"), F.col(f"{r}__m").alias("matches"),
        F.when(F.col("_n") > 0, F.col(f"{r}__m") / F.col("_n")).alias("share"),
        (F.col(f"{r}__ov") if r != "union" else F.lit(None).cast("long")).alias("overlap_any_other"),
        F.col(f"{r}__mf").alias("median_price_flagged"), F.col(f"{r}__mu").alias("median_price_unflagged"),
        F.col(f"{r}__reach").alias("reach_50k")) for r in rules + ("union",)]
    return agg.select(F.inline(F.array(*structs)))


def broad_keyword_flags(cleaned: DataFrame, keywords=TRIM_LUXURY_PHRASES + EQUIPMENT_PHRASES,
                        text_col: str = "description") -> DataFrame:
    """Plain-substring keyword flag (no word bounds) and the price profile per flag value."""
    flag = mentions_any(lowered_text(text_col), keywords, word_bounded=False).cast("int")
    per = cleaned.select(flag.alias("flag"), "price").groupBy("flag").agg(
        F.count(F.lit(1)).alias("rows"), median("price").alias("median_price"))
    # two rows (flag 0 and 1): a global window is fine
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return per.select("flag", "rows", (F.col("rows") / total).alias("share"), "median_price")
