"""Streaming count of posts per UTC posting day and state, with late posts.

A post counts in the day it was posted, however late it is delivered, so the
result doesn't depend on how files are dealt to batches.  The stream therefore
keeps, spread over its state partitions, the (id, posting time) of every post,
which also removes repeated deliveries.  Where state must stay bounded, name a
``lateness``: posts delivered later than that may then be left out.

Each micro-batch's updated rows are written under their batch id; a replayed
batch overwrites its own folder, so a restart never double counts.  The final
table keeps, per (day, state), the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise import config as C
from lotwise.functions.parse import norm_text, parse_decimal, parse_offset_timestamp, utc_date
from lotwise.sources import POSTS_SCHEMA


def daily_post_counts(posts: DataFrame, lateness: str | None = None, price_min: float = C.PRICE_MIN,
                      price_max: float = C.PRICE_MAX) -> DataFrame:
    """Per (UTC posting day, state): distinct posts and the median kept price (works on a stream)."""
    p = posts.select(
        "id", parse_offset_timestamp("posting_date").alias("posted"), norm_text("state").alias("state"),
        parse_decimal("price").alias("price"))
    p = p.filter(F.col("posted").isNotNull())
    p = (p.withWatermark("posted", lateness) if lateness else p).dropDuplicates(["id", "posted"])
    kept = F.when(F.col("price").between(price_min, price_max), F.col("price"))
    return (p.groupBy(F.window("posted", "1 day").alias("w"), "state")
            .agg(F.count(F.lit(1)).alias("posts"), F.median(kept).alias("median_price"))
            .select(utc_date(F.col("w.start")).alias("day"), "state", "posts", "median_price"))


def run_daily_post_counts(spark: SparkSession, table: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Runs (or resumes) the stream over a Parquet table, a file or a folder of part files, until it has read them all.

    State and progress live in ``out_dir/checkpoint``; batch results in
    ``out_dir/updates``.  Returns the final table.
    """
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = table.rstrip("/").rsplit("/", 1)
    counts = daily_post_counts(reader.parquet(f"{folder}/{{{name}}}"))  # as a pattern, a stream may also name a single file
    updates = f"{out_dir}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{updates}/batch_id={batch_id}")

    query = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return final_counts(spark, updates)


def final_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Latest emitted row per (day, state) over all written batches."""
    rows = spark.read.parquet(updates_dir)
    latest = Window.partitionBy("day", "state").orderBy(F.desc("batch_id"))
    return (rows.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
            .select("day", "state", F.col("posts").cast("long"), "median_price"))


# Reference SQL (DuckDB) stating the final table of the stream over a view ``vehicle_posts``.
def _reference_sql() -> str:
    from lotwise.operators.clean import PARSED_POSTS_SQL_CTE
    return "WITH " + PARSED_POSTS_SQL_CTE + """,
d AS (SELECT DISTINCT ON (id) id, posting_date, state, price FROM parsed WHERE posting_date IS NOT NULL)
SELECT CAST(posting_date AS DATE) AS day, state, count(*) AS posts,
       median(CASE WHEN price BETWEEN 500 AND 150000 THEN price END) AS median_price
FROM d GROUP BY 1, 2"""


DAILY_POST_COUNTS_SQL = _reference_sql()
