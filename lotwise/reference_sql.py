"""Reference SQL (DuckDB) of every query whose result it can state exactly, keyed by query name.

Each text runs over views named vehicle_posts, price_scores, listing_closings and region_sites.
"""

from lotwise.operators import clean, closings, comparables, features_sql, ingest_sql, market_sql, profile_sql, scores_sql, state_prices
from lotwise.streaming.daily_counts import DAILY_POST_COUNTS_SQL
from lotwise.streaming.underpriced_alerts import UNDERPRICED_ALERTS_SQL


def reference_sql() -> dict[str, str]:
    return {
        "clean_listings": clean.CLEAN_LISTINGS_SQL,
        "incremental_listing_upsert": "WITH " + clean.CLEANED_SQL_CTE
        + "\nSELECT id, price, year, manufacturer, model, odometer, VIN, posting_date FROM cleaned",
        "cleaning_funnel": clean.CLEANING_FUNNEL_SQL,
        "streaming_daily_post_counts": DAILY_POST_COUNTS_SQL,
        "listing_features": features_sql.LISTING_FEATURES_SQL,
        "description_keyword_features": features_sql.DESCRIPTION_KEYWORD_FEATURES_SQL,
        "raw_parse_quarantine": ingest_sql.RAW_PARSE_QUARANTINE_SQL,
        "region_site_check": ingest_sql.REGION_SITE_CHECK_SQL,
        "latest_price_scores": ingest_sql.LATEST_PRICE_SCORES_SQL,
        "repost_chains": ingest_sql.REPOST_CHAINS_SQL,
        "hot_region_price_profile": ingest_sql.HOT_REGION_PRICE_PROFILE_SQL,
        "raw_missing_summary": profile_sql.RAW_MISSING_SUMMARY_SQL,
        "raw_numeric_describe": profile_sql.RAW_NUMERIC_DESCRIBE_SQL,
        "raw_top_values": profile_sql.RAW_TOP_VALUES_SQL,
        "price_skewness": market_sql.PRICE_SKEWNESS_SQL,
        "depreciation_milestones": market_sql.DEPRECIATION_MILESTONES_SQL,
        "depreciation_curve": market_sql.DEPRECIATION_CURVE_SQL,
        "cheapest_top_manufacturer": market_sql.CHEAPEST_TOP_MANUFACTURER_SQL,
        "odometer_price_bins": market_sql.ODOMETER_PRICE_BINS_SQL,
        "manufacturer_median_price": market_sql.MANUFACTURER_MEDIAN_PRICE_SQL,
        "state_median_spread": market_sql.STATE_MEDIAN_SPREAD_SQL,
        "price_value_heaping": market_sql.PRICE_VALUE_HEAPING_SQL,
        "age_odometer_median_grid": market_sql.AGE_ODOMETER_MEDIAN_GRID_SQL,
        "model_cardinality_bands": market_sql.MODEL_CARDINALITY_BANDS_SQL,
        "date_span_and_drive_share": market_sql.DATE_SPAN_AND_DRIVE_SHARE_SQL,
        "price_histogram": market_sql.PRICE_HISTOGRAM_SQL,
        "naive_price_baselines": market_sql.NAIVE_PRICE_BASELINES_SQL,
        "days_on_market_report": closings.DAYS_ON_MARKET_SQL,
        "mix_adjusted_state_prices": state_prices.MIX_ADJUSTED_STATE_PRICES_SQL,
        "comparable_listing_valuation": comparables.COMPARABLE_LISTING_SQL,
        "streaming_underpriced_alerts": UNDERPRICED_ALERTS_SQL,
        "residual_z_histogram": scores_sql.RESIDUAL_Z_HISTOGRAM_SQL,
        "price_model_metrics": scores_sql.PRICE_MODEL_METRICS_SQL,
        "residual_robust_z": scores_sql.RESIDUAL_ROBUST_Z_SQL,
        "conformal_interval_calibration": scores_sql.CONFORMAL_INTERVAL_CALIBRATION_SQL,
    }
