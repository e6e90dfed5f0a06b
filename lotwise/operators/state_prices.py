"""State price levels with the vehicle mix taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.binning import right_closed_index
from lotwise.operators.features_sql import FEATURES_SQL_CTE

AGE_EDGES = (0, 3, 6, 10, 15, 60)
_CAR = ["manufacturer", "model", "age_bucket"]


def mix_adjusted_state_prices(features: DataFrame) -> DataFrame:
    """Per state: what its listings cost against the same cars in all other states.

    Cars are the same when manufacturer, model and age bucket are.  Listings
    without such a car elsewhere, without state or model, or of an age outside
    the buckets are left out.  Equal prices are counted before states meet, and
    a price meets each state at most once, so the work grows with the number
    of states, never with the square of a popular model's listings.
    """
    cars = (features.where("trim(state) <> '' and trim(model) <> ''")
            .withColumn("age_bucket", right_closed_index("age", AGE_EDGES)).where("age_bucket is not null")
            .groupBy(*_CAR, "state", "price").agg(F.count(F.lit(1)).alias("n")))
    states = cars.select(*_CAR, F.col("state").alias("home")).distinct()
    elsewhere = (cars.join(states, _CAR).where("state <> home").groupBy(*_CAR, F.col("home").alias("state"))
                 .agg(F.expr("percentile(price, 0.5, n)").alias("elsewhere")))
    return cars.join(elsewhere, [*_CAR, "state"]).groupBy("state").agg(
        F.sum("n").alias("listings"), F.expr("percentile(price, 0.5, n)").alias("median_price"),
        F.expr("percentile(elsewhere, 0.5, n)").alias("median_elsewhere"),
        (100 * (F.expr("percentile(price / elsewhere, 0.5, n)") - 1)).alias("premium_pct"))


MIX_ADJUSTED_STATE_PRICES_SQL = "WITH " + FEATURES_SQL_CTE + """,
cars AS (SELECT id, manufacturer, model, state, price,
                CASE WHEN age <= 3 THEN 1 WHEN age <= 6 THEN 2 WHEN age <= 10 THEN 3 WHEN age <= 15 THEN 4 ELSE 5 END AS bucket
         FROM features WHERE age > 0 AND age <= 60 AND trim(state) <> '' AND trim(model) <> ''),
priced AS (SELECT a.id, a.state, a.price, median(b.price) AS elsewhere
           FROM cars a JOIN cars b ON a.manufacturer = b.manufacturer AND a.model = b.model AND a.bucket = b.bucket
                                  AND a.state <> b.state GROUP BY ALL)
SELECT state, count(*) AS listings, median(price) AS median_price, median(elsewhere) AS median_elsewhere,
       100 * (median(price / elsewhere) - 1) AS premium_pct
FROM priced GROUP BY state"""
