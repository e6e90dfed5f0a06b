"""Reference SQL (DuckDB) for raw-data profiles."""

from lotwise.operators.clean import PARSED_POSTS_SQL_CTE
from lotwise.operators.profile import TOP_VALUE_COLUMNS
from lotwise.sources.tables import POSTS_SCHEMA

RAW_MISSING_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count(\"{c}\") AS missing_count, "
    f"round(100.0 * (count(*) - count(\"{c}\")) / count(*), 2) AS missing_pct FROM vehicle_posts"
    for c in POSTS_SCHEMA.fieldNames())


def _describe(c):
    qs = ", ".join(f"quantile_cont({c}, {q}) AS {n}" for q, n in (
        (0.01, "p01"), (0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95"), (0.99, "p99")))
    return (f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
            f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
            f"{qs}, CAST(max({c}) AS DOUBLE) AS max FROM parsed")


RAW_NUMERIC_DESCRIBE_SQL = "WITH " + PARSED_POSTS_SQL_CTE + "\n" + " UNION ALL ".join(
    _describe(c) for c in ("price", "year", "odometer"))

RAW_TOP_VALUES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM vehicle_posts" for c in TOP_VALUE_COLUMNS) + """),
c AS (SELECT column_name, value, count(*) AS rows FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS FIRST) AS rank
      FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows FROM r WHERE rank <= 15"""
