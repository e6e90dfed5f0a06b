"""lotwise: Spark-native analytics for used-vehicle classified listings.

Raw scraped posts are cleaned and deduplicated, turned into model features,
profiled into market tables, split and encoded for price models, and scored
for calibrated price intervals and suspicious listings.  Every operator takes
a DataFrame and returns a DataFrame built from Spark expressions, so Catalyst
plans the whole job and the work spreads across the cluster.
"""

__all__ = ["config"]
