"""Shared constants of the listing jobs (all are defaults of operator parameters)."""

RANDOM_SEED = 42

# Reference calendar year used for vehicle age when a post has no posting date.
REFERENCE_YEAR = 2021
AGE_MIN = 1

# Row rules of the cleaning job (inclusive bounds).
PRICE_MIN, PRICE_MAX = 500.0, 150000.0
YEAR_MIN, YEAR_MAX = 1970, 2022
ODOMETER_MIN, ODOMETER_MAX = 1.0, 500000.0
VALID_TITLE_STATUS = ("clean", "rebuilt")

# Text columns that are trimmed and lower-cased on ingest.
NORMALISED_TEXT_COLUMNS = (
    "manufacturer", "model", "condition", "cylinders", "fuel", "title_status",
    "transmission", "drive", "size", "type", "paint_color", "state", "region",
)
CORE_COLUMNS = ("manufacturer",)

# Price segments, right-closed: (0,5000], (5000,10000], ...
PRICE_SEGMENT_EDGES = (0, 5000, 10000, 20000, 50000, 150000)
PRICE_SEGMENT_LABELS = ("<5k", "5-10k", "10-20k", "20-50k", "50-150k")

# Age buckets, right-closed: (0,3], (3,6], (6,10], (10,15], (15,60]
AGE_BUCKET_EDGES = (0, 3, 6, 10, 15, 60)
AGE_BUCKET_LABELS = ("0-3", "4-6", "7-10", "11-15", "16+")

ANOMALY_Z_THRESHOLD = 3.5
STRONG_Z, STRONG_PCT = 5.0, 85.0
MAD_SCALE = 1.4826
INTERVAL_ALPHA = 0.10

# Numeric and categorical model inputs.
NUMERIC_FEATURES = (
    "age", "odometer", "mileage_per_year", "log_odometer", "cylinders_num",
    "desc_trim_luxury", "desc_equip_count", "desc_len_log",
)
LOW_CARD_FEATURES = (
    "manufacturer", "condition", "cylinders", "fuel", "title_status",
    "transmission", "drive", "size", "type", "paint_color",
)
HIGH_CARD_FEATURE = "model"
TEXT_FEATURES = ("desc_trim_luxury", "desc_equip_count", "desc_len_log")
