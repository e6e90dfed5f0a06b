"""How long listings stay on the market, from delivered closings of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.clean import CLEANED_SQL_CTE

_DAY = 86_400_000_000  # microseconds


def days_on_market(listings: DataFrame, closings: DataFrame, within_days: int = 30) -> DataFrame:
    """Median days to a sale and share sold within ``within_days`` per manufacturer.

    Listings that left unsold, or are still open at the latest closing of the
    table, count as unsold up to then: shares come from the Kaplan-Meier
    estimate.  A post's latest closing decides; listings that end before they
    were posted, or have no posting date, are left out.  Rows are counted per
    manufacturer and day before any ordering, so a window never holds listings.
    """
    closed = closings.where("closed_at is not null")
    last = closed.groupBy(F.col("post_id").alias("id")).agg(F.max(F.struct("closed_at", "reason")).alias("closing"))
    last = last.select("id", F.col("closing.closed_at").alias("ended"), "closing.reason")
    end = F.coalesce("ended", closed.agg(F.max("closed_at")).scalar())
    lived = (listings.where("posting_date is not null").select("id", "manufacturer", "posting_date")
             .join(last, "id", "left").withColumn("ended", end).where("ended >= posting_date")
             .select("manufacturer", F.floor((F.unix_micros("ended") - F.unix_micros("posting_date")) / _DAY).cast("int").alias("days"),
                     F.coalesce(F.lower(F.trim("reason")) == "sold", F.lit(False)).cast("long").alias("sold")))
    daily = lived.groupBy("manufacturer", "days").agg(F.count(F.lit(1)).alias("listings"), F.sum("sold").alias("sold"))
    later = Window.partitionBy("manufacturer").orderBy(F.desc("days"))
    earlier = Window.partitionBy("manufacturer").orderBy("days")
    unsold = (daily.withColumn("at_risk", F.sum("listings").over(later))
              .withColumn("unsold", F.product(1 - F.col("sold") / F.col("at_risk")).over(earlier)))
    return unsold.groupBy("manufacturer").agg(
        F.sum("listings").alias("listings"), F.sum("sold").alias("sold"),
        F.min(F.when(F.col("unsold") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
        (100 * (1 - F.coalesce(F.min(F.when(F.col("days") <= within_days, F.col("unsold"))), F.lit(1.0)))).alias(f"sold_{within_days}d_pct"))


DAYS_ON_MARKET_SQL = "WITH " + CLEANED_SQL_CTE + """,
last AS (SELECT post_id, max(closed_at) AS closed_at, arg_max(lower(trim(reason)), closed_at) AS reason
         FROM (SELECT post_id, closed_at, coalesce(max(reason), '') AS reason FROM listing_closings
               WHERE closed_at IS NOT NULL GROUP BY ALL) GROUP BY post_id),
ends AS (SELECT manufacturer, posting_date, coalesce(l.reason = 'sold', false) AS sold,
                coalesce(l.closed_at, (SELECT max(closed_at) FROM listing_closings)) AS ended
         FROM cleaned c LEFT JOIN last l ON l.post_id = c.id WHERE posting_date IS NOT NULL),
lived AS (SELECT manufacturer, sold, (epoch_us(ended) - epoch_us(posting_date)) // 86400000000 AS days
          FROM ends WHERE epoch_us(ended) >= epoch_us(posting_date)),
steps AS (SELECT a.manufacturer, a.days,
                 1 - (count(*) FILTER (b.days = a.days AND b.sold)) / CAST(count(*) AS DOUBLE) AS kept
          FROM (SELECT DISTINCT manufacturer, days FROM lived) a JOIN lived b
            ON b.manufacturer = a.manufacturer AND b.days >= a.days GROUP BY ALL),
curve AS (SELECT manufacturer, days, product(kept) OVER (PARTITION BY manufacturer ORDER BY days) AS s FROM steps)
SELECT manufacturer, count(*) AS listings, count(*) FILTER (sold) AS sold,
       (SELECT min(days) FROM curve c WHERE c.manufacturer = l.manufacturer AND s <= 0.5 + 1e-9) AS median_days,
       100 * (1 - coalesce((SELECT min(s) FROM curve c WHERE c.manufacturer = l.manufacturer AND days <= 30), 1)) AS sold_30d_pct
FROM lived l GROUP BY manufacturer"""
