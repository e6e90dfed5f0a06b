"""Reference SQL (DuckDB) for the row-wise features, over a view ``vehicle_posts``."""

from lotwise.functions.text import EQUIPMENT_PHRASES, TRIM_LUXURY_PHRASES
from lotwise.operators.clean import CLEANED_SQL_CTE

# Word bounds without look-around (RE2): a non-word character or an end on each side.
_W = r"[\p{L}\p{N}_]"


def _bounded(phrases) -> str:
    alt = "|".join(phrases)
    return f"'(^|[^\\p{{L}}\\p{{N}}_])({alt})($|[^\\p{{L}}\\p{{N}}_])'"


FEATURES_SQL_CTE = CLEANED_SQL_CTE + r""",
feats AS (
  SELECT *, CAST(greatest(1, coalesce(year(posting_date), 2021) - year) AS INTEGER) AS age,
         ln(1 + price) AS log_price, ln(1 + odometer) AS log_odometer,
         TRY_CAST(nullif(regexp_extract(cylinders, '(\d+)', 1), '') AS DOUBLE) AS cylinders_num
  FROM cleaned
),
features AS (SELECT *, odometer / age AS mileage_per_year FROM feats)"""

LISTING_FEATURES_SQL = "WITH " + FEATURES_SQL_CTE + """
SELECT id, age, mileage_per_year, log_price, log_odometer, cylinders_num FROM features"""

_LOW = "lower(coalesce(description, ''))"

DESCRIPTION_KEYWORD_FEATURES_SQL = "WITH " + CLEANED_SQL_CTE + f"""
SELECT id,
  CAST(regexp_matches({_LOW}, {_bounded(TRIM_LUXURY_PHRASES)}) AS INTEGER) AS desc_trim_luxury,
  CAST({' + '.join(f"CAST(regexp_matches({_LOW}, {_bounded([p])}) AS INTEGER)" for p in EQUIPMENT_PHRASES)}
       AS INTEGER) AS desc_equip_count,
  ln(1 + length(coalesce(description, ''))) AS desc_len_log
FROM cleaned"""
