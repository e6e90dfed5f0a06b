"""Loading the listing tables of a data folder and the frames most reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.operators.clean import clean_listings, first_posts, parse_posts, passing_rows
from lotwise.operators.features import add_description_features, add_listing_features
from lotwise.session import cut_lineage
from lotwise.sources import read_closings, read_posts, read_scores, read_sites, table_path

# What price models and their splits read of a listing; narrow rows are quicker to rank, shuffle and store.
MODEL_COLUMNS = ("id", "price", "year", *C.NUMERIC_FEATURES, *C.LOW_CARD_FEATURES, C.HIGH_CARD_FEATURE)


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts(spark, table_path(data_dir, "vehicle_posts"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scores(spark, table_path(data_dir, "price_scores"))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sites(spark, table_path(data_dir, "region_sites"))


def closings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_closings(spark, table_path(data_dir, "listing_closings"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings of the folder's raw posts (lazy plan)."""
    return clean_listings(posts(spark, data_dir))


def model_table(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    """Cleaned listings with every numeric and text feature (lazy plan).

    Text features are taken before deduplication, so no description is shuffled.
    ``with_arrival`` adds ``arrived``, the time when the post was scraped.
    """
    candidates = passing_rows(parse_posts(posts(spark, data_dir)))
    if with_arrival:
        candidates = candidates.withColumn("arrived", F.col("scraped_at"))
    return add_listing_features(first_posts(add_description_features(candidates, drop_text=True)))


def model_table_checkpointed(spark: SparkSession, data_dir: str, columns=("*",)) -> DataFrame:
    """The model table, or some columns of it, written once to the shared checkpoint folder.

    Model fitting reads its input many times (one pass per tree level); the
    checkpoint cuts the cleaning plan out of every pass and survives the
    loss of executors.
    """
    return cut_lineage(model_table(spark, data_dir).select(*columns))
