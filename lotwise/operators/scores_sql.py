"""Reference SQL (DuckDB) for evaluations of delivered price scores."""

from lotwise.operators.features_sql import FEATURES_SQL_CTE
from lotwise.operators.ingest_sql import LATEST_PRICE_SCORES_SQL

_W = "WITH " + FEATURES_SQL_CTE + f""",
cur AS ({LATEST_PRICE_SCORES_SQL}),
scored AS (SELECT f.*, c.model_name, c.role, c.pred_log, c.lower_log, c.upper_log, ln(1 + f.price) AS y
           FROM cur c JOIN features f ON c.post_id = f.id)"""

PRICE_MODEL_METRICS_SQL = _W + """,
e AS (SELECT model_name, price, price - (exp(pred_log) - 1) AS err FROM scored
      WHERE role = 'test' AND pred_log IS NOT NULL)
SELECT model_name, count(*) AS rows, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae,
       100.0 * avg(CASE WHEN price > 0 THEN abs(err) / price END) AS mape,
       CASE WHEN var_pop(price) * count(*) > 0 THEN 1 - sum(err * err) / (var_pop(price) * count(*)) END AS r2
FROM e GROUP BY model_name"""

RESIDUAL_ROBUST_Z_SQL = _W + """,
r AS (SELECT id, y - pred_log AS residual_log FROM scored WHERE model_name = 'gbm_v3' AND pred_log IS NOT NULL),
m AS (SELECT median(residual_log) AS m, stddev_pop(residual_log) AS sd FROM r),
d AS (SELECT median(abs(residual_log - m)) AS mad FROM r, m),
s AS (SELECT CASE WHEN mad <> 0 THEN mad WHEN sd <> 0 THEN sd ELSE 1.0 END AS scale, m FROM m, d)
SELECT id, residual_log, (residual_log - m) / (1.4826 * scale) AS residual_z,
       abs((residual_log - m) / (1.4826 * scale)) > 3.5 AS residual_flag,
       CASE WHEN residual_log < 0 THEN 'underpriced' ELSE 'overpriced' END AS direction
FROM r, s"""

CONFORMAL_INTERVAL_CALIBRATION_SQL = _W + """,
b AS (SELECT * FROM scored WHERE model_name = 'gbm_v3' AND lower_log IS NOT NULL AND upper_log IS NOT NULL),
cal AS (SELECT greatest(lower_log - y, y - upper_log) AS s FROM b WHERE role = 'calib'),
pos AS (SELECT least(1.0, 0.9 * (1 + 1.0 / count(*))) * (count(*) - 1) AS p FROM cal),
cal_ranked AS (SELECT s, row_number() OVER (ORDER BY s) - 1 AS i FROM cal),
q AS (SELECT max(CASE WHEN i = floor(p) THEN s END)
             + (p - floor(p)) * (coalesce(max(CASE WHEN i = floor(p) + 1 THEN s END), max(CASE WHEN i = floor(p) THEN s END))
                                 - max(CASE WHEN i = floor(p) THEN s END)) AS q
      FROM cal_ranked, pos GROUP BY p),
t AS (SELECT id, price, lower_log - q AS cal_lower_log, upper_log + q AS cal_upper_log FROM b, q WHERE role = 'test')
SELECT id, cal_lower_log, cal_upper_log, exp(cal_lower_log) - 1 AS lower_price, exp(cal_upper_log) - 1 AS upper_price,
       price BETWEEN exp(cal_lower_log) - 1 AND exp(cal_upper_log) - 1 AS covered FROM t"""

RESIDUAL_Z_HISTOGRAM_SQL = "WITH z AS (" + RESIDUAL_ROBUST_Z_SQL + """),
x AS (SELECT greatest(least(residual_z, 10), -10) AS x FROM z WHERE residual_z IS NOT NULL),
span AS (SELECT min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS low,
                max(x) + CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS high FROM x),
bins AS (SELECT CAST(i AS INTEGER) AS bin, low + (high - low) * i / 80 AS bin_lower, low + (high - low) * (i + 1) / 80 AS bin_upper
         FROM span, range(80) r(i) WHERE low IS NOT NULL)
SELECT bin, bin_lower, bin_upper, count(x) AS rows
FROM bins LEFT JOIN x ON x >= bin_lower AND (x < bin_upper OR bin = 79) GROUP BY ALL"""
