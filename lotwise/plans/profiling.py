"""Raw-data profiles, market tables, attrition and text reports over a data folder.

Each function takes (spark, data_dir) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import attrition, closings, comparables, ingest, market, profile, state_prices, text_reports
from lotwise.operators.alignment import require_aligned, table_alignment
from lotwise.operators.clean import clean_listings
from lotwise.plans import inputs
from lotwise.session import new_work_dir
from lotwise.sources import write_table


# raw profiles -------------------------------------------------------------------------------

def raw_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent per raw column."""
    return profile.missing_summary(inputs.posts(spark, data_dir))


def raw_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe of parsed raw price, year and odometer."""
    return profile.raw_numeric_describe(inputs.posts(spark, data_dir))


def raw_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen most frequent raw values of ten categorical columns."""
    return profile.top_values(inputs.posts(spark, data_dir))


def clean_before_after_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw versus cleaned describe of price, year, odometer and cleaned null counts."""
    return profile.before_after_describe(inputs.posts(spark, data_dir), inputs.cleaned(spark, data_dir))


def raw_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a present but unparseable numeric or date field."""
    return quarantine_job(spark, data_dir)


def quarantine_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes ``quarantined_posts``, and ``cleaned_listings`` made of the other posts, below ``out_dir``.

    Returns the quarantined rows as stored.
    """
    out = out_dir or new_work_dir(spark, "quarantine")
    bad, good = ingest.split_quarantine(inputs.posts(spark, data_dir))
    write_table(clean_listings(good), f"{out}/cleaned_listings")
    return write_table(bad, f"{out}/quarantined_posts")


def region_site_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with an unknown region or a state that disagrees with the site directory."""
    return ingest.region_site_check(inputs.posts(spark, data_dir), inputs.sites(spark, data_dir))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles posted more than once (by VIN or fingerprint) with first and last post."""
    return ingest.repost_chains(inputs.posts(spark, data_dir))


def hot_region_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quantiles per region of the raw posts."""
    return ingest.hot_region_price_profile(inputs.posts(spark, data_dir))


def latest_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current delivered score per post and model."""
    return ingest.latest_price_scores(inputs.scores(spark, data_dir))


# market tables ------------------------------------------------------------------------------

def price_skewness(spark, data_dir):
    return market.price_skewness(inputs.model_table(spark, data_dir))


def depreciation_milestones(spark, data_dir):
    return market.depreciation_milestones(inputs.model_table(spark, data_dir))


def depreciation_curve(spark, data_dir):
    return market.depreciation_curve(inputs.model_table(spark, data_dir))


def odometer_price_bins(spark, data_dir):
    return market.odometer_price_bins(inputs.model_table(spark, data_dir))


def price_box_by_type_condition(spark, data_dir):
    return market.price_box_by_type_condition(inputs.model_table(spark, data_dir))


def manufacturer_median_price(spark, data_dir):
    return market.manufacturer_median_price(inputs.model_table(spark, data_dir))


def state_median_spread(spark, data_dir):
    return market.state_median_spread(inputs.model_table(spark, data_dir))


def numeric_correlation_matrix(spark, data_dir):
    return market.numeric_correlation_matrix(inputs.model_table(spark, data_dir))


def price_value_heaping(spark, data_dir):
    return market.price_value_heaping(inputs.model_table(spark, data_dir))


def vin_condition_confound(spark, data_dir):
    return market.vin_condition_confound(inputs.model_table(spark, data_dir))


def age_odometer_median_grid(spark, data_dir):
    return market.age_odometer_median_grid(inputs.model_table(spark, data_dir))


def missingness_cooccurrence(spark, data_dir):
    return market.missingness_cooccurrence(inputs.model_table(spark, data_dir))


def model_cardinality_bands(spark, data_dir):
    return market.model_cardinality_bands(inputs.model_table(spark, data_dir))


def date_span_and_drive_share(spark, data_dir):
    return market.date_span_and_drive_share(inputs.model_table(spark, data_dir))


def cheapest_top_manufacturer(spark, data_dir):
    return market.cheapest_top_manufacturer(inputs.model_table(spark, data_dir))


def price_histogram(spark, data_dir):
    return market.price_histogram(inputs.model_table(spark, data_dir))


def naive_price_baselines(spark, data_dir):
    return market.naive_price_baselines(inputs.model_table(spark, data_dir))


def approx_median_price_by_manufacturer(spark, data_dir):
    return market.approx_median_price_by_manufacturer(inputs.model_table(spark, data_dir))


def approx_distinct_models(spark, data_dir):
    return market.approx_distinct_models(inputs.model_table(spark, data_dir))


# attrition ----------------------------------------------------------------------------------

def retention_by_category(spark, data_dir):
    return attrition.retention_by_category(inputs.posts(spark, data_dir), inputs.cleaned(spark, data_dir))


def retention_by_band(spark, data_dir):
    return attrition.retention_by_band(inputs.posts(spark, data_dir), inputs.cleaned(spark, data_dir))


def missingness_shift(spark, data_dir):
    return attrition.missingness_shift(inputs.posts(spark, data_dir), inputs.cleaned(spark, data_dir))


def largest_segment_drift(spark, data_dir):
    return attrition.largest_segment_drift(retention_by_category(spark, data_dir))


# text reports -------------------------------------------------------------------------------

def description_availability(spark, data_dir):
    return text_reports.description_availability(inputs.cleaned(spark, data_dir))


def keyword_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword premium within (make, model, year) groups; the text table must hold the cleaned listings."""
    text_table = inputs.model_table(spark, data_dir)
    require_aligned(table_alignment(text_table, inputs.cleaned(spark, data_dir), "state", ["id", "manufacturer", "model", "year", "price", "odometer"]))
    return text_reports.keyword_price_premium(text_reports.keyword_flag(text_table))


def junk_rule_report(spark, data_dir):
    return text_reports.junk_rule_report(inputs.cleaned(spark, data_dir))


def broad_keyword_flags(spark, data_dir):
    return text_reports.broad_keyword_flags(inputs.cleaned(spark, data_dir))


def days_on_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median days to a sale and share sold within 30 days per manufacturer, unsold listings included."""
    return closings.days_on_market(inputs.cleaned(spark, data_dir), inputs.closings(spark, data_dir))


def mix_adjusted_state_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each state's listings cost against the same cars in other states."""
    return state_prices.mix_adjusted_state_prices(inputs.model_table(spark, data_dir))


def comparable_listing_valuation(spark: SparkSession, data_dir: str, years: int = 1, miles: float = 20_000.0) -> DataFrame:
    """Median asking price of each listing's comparables, and how far it lies below that."""
    return comparables.value_by_comparables(inputs.cleaned(spark, data_dir), years, miles)
