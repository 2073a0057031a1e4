"""Declared schemas of the retail tables.

The raw export arrives as files whose schema is fixed by the exporting system;
jobs that ingest it check the files against these declarations instead of
trusting inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The wide export: line | customer snapshot | product snapshot | store | arrival.
RETAIL_RECORDS = _schema(
    ("transaction_id", _L), ("line_number", _I), ("transaction_date", _S),
    ("customer_id", _L), ("product_id", _L), ("quantity", _I), ("unit_price", _D),
    ("discount_applied", _D), ("payment_method", _S), ("store_location", _S),
    ("transaction_hour", _I), ("day_of_week", _S), ("week_of_year", _I),
    ("month_of_year", _I), ("avg_purchase_value", _D), ("purchase_frequency", _S),
    ("last_purchase_date", _S), ("avg_discount_used", _D), ("preferred_store", _S),
    ("online_purchases", _I), ("in_store_purchases", _I),
    ("avg_items_per_transaction", _D), ("total_returned_items", _I),
    ("total_returned_value", _D), ("total_sales", _D), ("total_discounts_received", _D),
    ("total_items_purchased", _I), ("avg_spent_per_category", _D),
    ("max_single_purchase_value", _D), ("min_single_purchase_value", _D),
    ("channel", _S),
    ("age", _I), ("gender", _S), ("income_bracket", _S), ("loyalty_program", _S),
    ("membership_years", _I), ("churn", _I), ("transactions_count", _I),
    ("average_spent", _D), ("days_since_last_purchase", _I), ("app_usage", _S),
    ("website_visits", _I), ("social_media_engagement", _S),
    ("product_category", _S), ("product_name", _S), ("product_brand", _S),
    ("product_rating", _D), ("product_return_rate", _D),
    ("store_city", _S), ("store_state", _S), ("store_zip_code", _S),
    ("distance_to_store", _D), ("holiday_season", _S), ("season", _S), ("weekend", _S),
    ("ingested_at", _TS),
)

CUSTOMER_PROFILES = _schema(
    ("customer_id", _L), ("age", _I), ("gender", _S), ("income_bracket", _S),
    ("loyalty_program", _S), ("membership_years", _I), ("churn", _I),
    ("marital_status", _S), ("number_of_children", _I), ("education_level", _S),
    ("occupation", _S), ("transactions_count", _I), ("average_spent", _D),
    ("days_since_last_purchase", _I), ("email_subscriptions", _S), ("app_usage", _S),
    ("website_visits", _I), ("social_media_engagement", _S), ("updated_at", _TS),
)

PRODUCT_CATALOG = _schema(
    ("product_id", _L), ("product_category", _S), ("unit_price", _D), ("product_name", _S),
    ("product_brand", _S), ("product_rating", _D), ("product_review_count", _I),
    ("product_stock", _I), ("product_return_rate", _D), ("product_size", _S),
    ("product_weight", _D), ("product_color", _S), ("product_material", _S),
    ("product_manufacture_date", _S), ("product_expiry_date", _S),
    ("product_shelf_life", _I),
)

DEMAND_LABELS = _schema(("product_id", _L), ("high_demand_product", _I))

STORE_DIRECTORY = _schema(
    ("store_location", _S), ("store_city", _S), ("store_state", _S),
    ("store_zip_code", _S), ("region", _S),
)

CHURN_SCORES = _schema(("customer_id", _L), ("run_date", T.DateType()), ("churn_probability", _D))

TABLE_SCHEMAS = {
    "retail_records": RETAIL_RECORDS,
    "customer_profiles": CUSTOMER_PROFILES,
    "product_catalog": PRODUCT_CATALOG,
    "demand_labels": DEMAND_LABELS,
    "store_directory": STORE_DIRECTORY,
    "churn_scores": CHURN_SCORES,
}

# Column groups of the wide export, used to split it into entity tables.
CUSTOMER_FIELDS = (
    "age", "gender", "income_bracket", "loyalty_program", "membership_years", "churn",
    "transactions_count", "average_spent", "days_since_last_purchase", "app_usage",
    "website_visits", "social_media_engagement",
)
PRODUCT_FIELDS = (
    "product_category", "product_name", "product_brand", "product_rating",
    "product_return_rate",
)
STORE_FIELDS = (
    "store_location", "store_city", "store_state", "store_zip_code", "distance_to_store",
    "holiday_season", "season", "weekend",
)
