"""Reference SQL (DuckDB) for raw-delivery checks and current scores."""

from lotwise.operators.clean import _DEC, _TS, _WS, PARSED_POSTS_SQL_CTE, _sql_norm


def _present(c):
    return f"({c} IS NOT NULL AND trim({c}, {_WS}) <> '')"


RAW_PARSE_QUARANTINE_SQL = f"""
WITH f AS (
  SELECT id, price, year, odometer, posting_date,
    nullif(concat_ws(',',
      CASE WHEN {_present('price')} AND NOT regexp_matches(trim(price, {_WS}), {_DEC}) THEN 'price' END,
      CASE WHEN {_present('year')} AND NOT regexp_matches(trim(year, {_WS}), {_DEC}) THEN 'year' END,
      CASE WHEN {_present('odometer')} AND NOT regexp_matches(trim(odometer, {_WS}), {_DEC}) THEN 'odometer' END,
      CASE WHEN {_present('posting_date')} AND NOT regexp_matches(trim(posting_date, {_WS}), {_TS})
           THEN 'posting_date' END), '') AS failed_fields
  FROM vehicle_posts)
SELECT * FROM f WHERE failed_fields IS NOT NULL"""

REGION_SITE_CHECK_SQL = f"""
WITH p AS (SELECT id, {_sql_norm('region')} AS region, {_sql_norm('state')} AS state FROM vehicle_posts),
s AS (SELECT {_sql_norm('region')} AS region, min({_sql_norm('state')}) AS site_state FROM region_sites GROUP BY 1),
j AS (
  SELECT p.*, CASE WHEN s.region IS NULL THEN 'unknown_region'
                   WHEN p.state IS NULL OR p.state <> s.site_state THEN 'state_mismatch' END AS issue
  FROM p LEFT JOIN s ON p.region = s.region)
SELECT region, state, issue, count(*) AS posts, min(id) AS first_id FROM j WHERE issue IS NOT NULL
GROUP BY region, state, issue"""

LATEST_PRICE_SCORES_SQL = """
SELECT post_id, model_name, role, pred_log, lower_log, upper_log, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id, model_name
                               ORDER BY scored_at DESC, pred_log DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM price_scores)) WHERE rn = 1"""

_PASSING = "WITH " + PARSED_POSTS_SQL_CTE + f""",
passing AS (
  SELECT DISTINCT ON (id) *, (VIN IS NOT NULL AND trim(VIN, {_WS}) <> '') AS vin_row FROM parsed
  WHERE price BETWEEN 500 AND 150000 AND year_value BETWEEN 1970 AND 2022
    AND odometer BETWEEN 1 AND 500000 AND (title_status IS NULL OR title_status IN ('clean', 'rebuilt'))
)"""

REPOST_CHAINS_SQL = _PASSING + """,
g AS (
  SELECT CASE WHEN vin_row THEN 'vin' ELSE 'fingerprint' END AS kind,
         count(*) AS posts,
         arg_min(id, (scraped_at, id)) AS first_id, arg_max(id, (scraped_at, id)) AS last_id,
         arg_min(price, (scraped_at, id)) AS price_first, arg_max(price, (scraped_at, id)) AS price_last
  FROM passing
  GROUP BY vin_row, CASE WHEN vin_row THEN VIN END, CASE WHEN NOT vin_row THEN manufacturer END,
           CASE WHEN NOT vin_row THEN model END, CASE WHEN NOT vin_row THEN price END,
           CASE WHEN NOT vin_row THEN odometer END)
SELECT kind, first_id, last_id, posts, price_first, price_last FROM g WHERE posts >= 2"""

HOT_REGION_PRICE_PROFILE_SQL = "WITH " + PARSED_POSTS_SQL_CTE + """,
d AS (SELECT DISTINCT ON (id) * FROM parsed),
k AS (SELECT region, id, CASE WHEN price BETWEEN 500 AND 150000 THEN price END AS kept FROM d)
SELECT region, count(*) AS posts, count(kept) AS priced, quantile_cont(kept, 0.1) AS p10,
       quantile_cont(kept, 0.5) AS p50, quantile_cont(kept, 0.9) AS p90
FROM k GROUP BY region HAVING count(kept) > 0"""
