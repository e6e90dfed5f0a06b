"""Reference SQL (DuckDB) for market tables over cleaned listings with features."""

from lotwise.operators.features_sql import FEATURES_SQL_CTE

_W = "WITH " + FEATURES_SQL_CTE

PRICE_SKEWNESS_SQL = _W + """,
x AS (SELECT 'price' AS measure, price AS v FROM features UNION ALL SELECT 'log_price', log_price FROM features),
m AS (SELECT measure, count(v) AS n, avg(v) AS mu FROM x GROUP BY measure),
c AS (SELECT x.measure, any_value(m.n) AS n, avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3
      FROM x JOIN m USING (measure) GROUP BY x.measure)
SELECT measure, n, CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skew
FROM c"""

DEPRECIATION_MILESTONES_SQL = _W + """,
a AS (SELECT unnest([1, 5, 10]) AS age),
s AS (SELECT a.age, count(f.price) AS rows, median(f.price) AS median_price
      FROM a LEFT JOIN features f ON f.age = a.age GROUP BY a.age)
SELECT age, rows, median_price,
       CASE WHEN median_price IS NOT NULL AND (SELECT median_price FROM s WHERE age = 1) IS NOT NULL
            THEN 100.0 * (1 - median_price / (SELECT median_price FROM s WHERE age = 1)) END AS pct_lost
FROM s"""

_TOP6 = """top AS (
  SELECT manufacturer FROM features WHERE manufacturer IS NOT NULL GROUP BY manufacturer
  ORDER BY count(*) DESC, manufacturer ASC LIMIT 6)"""

DEPRECIATION_CURVE_SQL = _W + ", " + _TOP6 + """,
spine AS (SELECT manufacturer, unnest(range(1, 31)) AS age FROM top),
s AS (SELECT manufacturer, age, count(*) AS rows, median(price) AS median_price
      FROM features WHERE manufacturer IN (SELECT manufacturer FROM top) AND age BETWEEN 1 AND 30 GROUP BY ALL)
SELECT spine.manufacturer, CAST(spine.age AS INTEGER) AS age, coalesce(s.rows, 0) AS rows, s.median_price
FROM spine LEFT JOIN s USING (manufacturer, age)"""

CHEAPEST_TOP_MANUFACTURER_SQL = _W + ", " + _TOP6 + """
SELECT manufacturer, count(*) AS rows, median(price) AS median_price
FROM features WHERE manufacturer IN (SELECT manufacturer FROM top)
GROUP BY manufacturer ORDER BY median_price, manufacturer LIMIT 1"""

ODOMETER_PRICE_BINS_SQL = _W + """,
c AS (SELECT quantile_cont(odometer, 0.99) AS cap FROM features),
b AS (SELECT price, odometer, cap, cap / 39 AS w, ceil(odometer / (cap / 39)) AS rb FROM features, c
      WHERE odometer <= cap),
b2 AS (SELECT price, cap, CAST(least(greatest(CASE WHEN odometer <= (rb - 1) * w THEN rb - 1
                                                  WHEN odometer > rb * w THEN rb + 1 ELSE rb END, 1), 39)
                                 AS INTEGER) AS bin FROM b)
SELECT bin, (bin - 1) * any_value(cap) / 39 AS bin_lower, bin * any_value(cap) / 39 AS bin_upper,
       count(*) AS rows, median(price) AS median_price FROM b2 GROUP BY bin"""

MANUFACTURER_MEDIAN_PRICE_SQL = _W + """
SELECT manufacturer, count(*) AS rows, median(price) AS median_price FROM features
WHERE manufacturer IS NOT NULL GROUP BY manufacturer HAVING count(*) >= 500"""

STATE_MEDIAN_SPREAD_SQL = _W + """,
m AS (SELECT state, median(price) AS median_price FROM features WHERE state IS NOT NULL GROUP BY state),
r AS (SELECT *, max(median_price) OVER () / min(median_price) OVER () AS spread_ratio,
             row_number() OVER (ORDER BY median_price DESC, state) AS rt,
             row_number() OVER (ORDER BY median_price ASC, state) AS rb FROM m)
SELECT 'top' AS side, CAST(rt AS INTEGER) AS rank, state, median_price, spread_ratio FROM r WHERE rt <= 12
UNION ALL
SELECT 'bottom', CAST(rb AS INTEGER), state, median_price, spread_ratio FROM r WHERE rb <= 12"""

PRICE_VALUE_HEAPING_SQL = _W + """,
e AS (SELECT CAST(CAST(trunc(price) AS BIGINT) % 1000 AS INTEGER) AS ending,
             CAST(trunc(odometer) AS BIGINT) % 1000 = 0 AS round_odo FROM features),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE ending = 995) AS n995,
             count(*) FILTER (WHERE ending = 0) AS n000, count(*) FILTER (WHERE round_odo) AS nround FROM e),
c AS (SELECT ending, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, ending) AS rank
      FROM e GROUP BY ending)
SELECT CAST(rank AS INTEGER) AS rank, ending, rows, rows / n AS share, n995 / n AS share_995, n000 / n AS share_000,
       nround / n AS share_round_odometer FROM c, t WHERE rank <= 12"""

_AGE_EDGES = (0, 2, 4, 6, 8, 10, 13, 16, 20, 60)
_ODO_EDGES = (0, 20000, 40000, 60000, 80000, 100000, 130000, 160000, 200000, 500000)


def _case(col, edges):
    parts = " ".join(f"WHEN {col} > {a} AND {col} <= {b} THEN '{a}-{b}'" for a, b in zip(edges[:-1], edges[1:]))
    return f"CASE {parts} END"


def _labels(edges):
    return "[" + ", ".join(f"'{a}-{b}'" for a, b in zip(edges[:-1], edges[1:])) + "]"


AGE_ODOMETER_MEDIAN_GRID_SQL = _W + f""",
c AS (SELECT {_case('age', _AGE_EDGES)} AS age_band, {_case('odometer', _ODO_EDGES)} AS odometer_band, price
      FROM features),
s AS (SELECT age_band, odometer_band, count(*) AS rows, median(price) AS median_price FROM c
      WHERE age_band IS NOT NULL AND odometer_band IS NOT NULL GROUP BY ALL),
spine AS (SELECT a AS age_band, o AS odometer_band FROM unnest({_labels(_AGE_EDGES)}) t(a),
          unnest({_labels(_ODO_EDGES)}) u(o))
SELECT spine.age_band, spine.odometer_band, coalesce(rows, 0) AS rows, median_price
FROM spine LEFT JOIN s USING (age_band, odometer_band)"""

MODEL_CARDINALITY_BANDS_SQL = _W + """,
pm AS (SELECT model, count(*) AS n FROM features WHERE model IS NOT NULL GROUP BY model),
b AS (SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 4 THEN '2-4' WHEN n <= 19 THEN '5-19' WHEN n <= 99 THEN '20-99'
                  ELSE '100+' END AS band, n FROM pm),
s AS (SELECT band, count(*) AS models, sum(n) AS listings FROM b GROUP BY band),
o AS (SELECT count(*) AS distinct_models, avg(CAST(n < 5 AS DOUBLE)) AS share_models_under_5 FROM pm)
SELECT l.band, coalesce(models, 0) AS models, coalesce(listings, 0) AS listings, distinct_models,
       share_models_under_5
FROM unnest(['1', '2-4', '5-19', '20-99', '100+']) l(band) LEFT JOIN s USING (band), o"""

DATE_SPAN_AND_DRIVE_SHARE_SQL = _W + """,
o AS (SELECT avg(CAST(coalesce(drive = '4wd', false) AS DOUBLE)) AS overall_4wd,
             CAST(floor((epoch_us(max(posting_date)) - epoch_us(min(posting_date))) / 86400000000) AS INTEGER)
             AS span_days FROM features)
SELECT state, count(*) AS rows, avg(CAST(coalesce(drive = '4wd', false) AS DOUBLE)) AS share_4wd,
       any_value(overall_4wd) AS overall_4wd, any_value(span_days) AS span_days
FROM features, o WHERE state IS NOT NULL GROUP BY state"""

PRICE_HISTOGRAM_SQL = _W + """,
x AS (SELECT 'price' AS measure, price AS v FROM features UNION ALL SELECT 'log_price', log_price FROM features),
r AS (SELECT measure, min(v) AS lo, max(v) AS hi FROM x GROUP BY measure),
b AS (SELECT x.measure, lo, hi,
             CAST(CASE WHEN hi > lo THEN least(floor((v - lo) / ((hi - lo) / 60)), 59) ELSE 0 END AS INTEGER) AS bin
      FROM x JOIN r USING (measure))
SELECT measure, bin, any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 60 AS bin_lower, count(*) AS rows
FROM b GROUP BY measure, bin"""

NAIVE_PRICE_BASELINES_SQL = _W + """,
m AS (SELECT count(*) AS rows, stddev_samp(price) AS price_std, median(price) AS median_price FROM features)
SELECT rows, price_std, median_price, (SELECT avg(abs(price - median_price)) FROM features) AS mae_median FROM m"""

