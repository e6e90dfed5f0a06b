"""Streaming deal alerts: posts priced below the lower band of a price model.

Posts and scores arrive as two streams, in either order and weeks apart.  Both
are led into one stream of events per post id, whose state holds the post's
price once it is there and the distinct (time, band) pairs of its scores.  That is all a
later arrival on either side can need, so neither the order nor the batching
of arrivals changes the outcome, and repeated deliveries leave no trace.

State and progress are checkpointed.  A micro-batch writes the alerts that
it raised or moved to an earlier score under its batch id; a replayed batch
overwrites its own folder, so a restart neither loses nor repeats one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.clean import DEFAULT_RULES, CleaningRules, parse_posts, passing_rows
from lotwise.sources import POSTS_SCHEMA, SCORES_SCHEMA

ALERT_MODEL = "gbm_v3"


def post_events(posts: DataFrame, scores: DataFrame, model_name: str = ALERT_MODEL, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row per delivered post that passes the row rules (``price``) and per usable score (``score``), keyed by post id."""
    score = F.struct(F.col("scored_at"), F.col("lower_log"))
    sold = passing_rows(parse_posts(posts, rules), rules).select("id", "price", F.lit(None).cast("struct<scored_at:timestamp,lower_log:double>").alias("score"))
    usable = (F.col("model_name") == model_name) & F.col("lower_log").isNotNull() & ~F.isnan("lower_log")
    return sold.unionByName(scores.where(usable).select(F.col("post_id").alias("id"), F.lit(None).cast("double").alias("price"), score.alias("score")))


def underpriced_posts(events: DataFrame) -> DataFrame:
    """Posts whose price lies below the band of a score, with the earliest such score (works on a stream).

    Of two such scores at one time, the one with the lower band counts.
    """
    state = events.groupBy("id").agg(F.min("price").alias("price"), F.collect_set("score").alias("scores"))
    below = F.array_min(F.filter("scores", lambda s: F.log1p("price") < s["lower_log"]))
    return (state.select("id", "price", below.alias("score")).where(F.col("score").isNotNull())
            .select("id", "price", F.expm1("score.lower_log").alias("lower_price"), F.col("score.scored_at").alias("scored_at")))


def _stream(spark: SparkSession, table: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = os.path.split(table.rstrip("/"))
    return reader.parquet(f"{folder}/{{{name}}}")  # as a pattern, a stream may also name a single file


def run_underpriced_alerts(spark: SparkSession, posts_table: str, scores_table: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Runs (or resumes) the alerts until both tables are read, and returns every alert once.

    ``out_dir/checkpoint`` holds state and progress, ``out_dir/alerts`` what each
    batch raised.  Call again with the same folder when more files have arrived.
    """
    events = post_events(_stream(spark, posts_table, POSTS_SCHEMA, files_per_batch), _stream(spark, scores_table, SCORES_SCHEMA, files_per_batch))
    alerts = f"{out_dir}/alerts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    nothing = spark.createDataFrame([], "id long, price double, lower_price double, scored_at timestamp")
    write_batch(nothing, -1)  # the table exists even if nothing arrives
    query = (underpriced_posts(events).writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_alerts(spark, alerts)


def current_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The latest state of every alert that any batch has raised."""
    rows = spark.read.schema("id long, price double, lower_price double, scored_at timestamp, batch_id long").parquet(alerts_dir)
    latest = rows.groupBy("id").agg(F.max_by(F.struct("price", "lower_price", "scored_at"), "batch_id").alias("a"))
    return latest.select("id", "a.*")


def _reference_sql() -> str:
    from lotwise.operators.clean import CLEANED_SQL_CTE
    return "WITH " + CLEANED_SQL_CTE + """,
matching AS (
  SELECT p.id, p.price, exp(s.lower_log) - 1 AS lower_price, s.scored_at
  FROM (SELECT DISTINCT id, price FROM passing) p JOIN price_scores s ON s.post_id = p.id
  WHERE s.model_name = 'gbm_v3' AND ln(1 + p.price) < s.lower_log
)
SELECT DISTINCT ON (id) id, price, lower_price, scored_at FROM matching ORDER BY id, scored_at, lower_price"""


# Reference SQL (DuckDB) stating all alerts over views ``vehicle_posts`` and ``price_scores``.
UNDERPRICED_ALERTS_SQL = _reference_sql()
