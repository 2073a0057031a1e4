"""Jobs: per-line and per-customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import features
from basketry.plans.common import dated, lines


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple lifetime value per customer."""
    return features.lifetime_value(dated(spark, data_dir))


def sales_by_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line sales per distinct rounded lifetime value."""
    return features.sales_by_clv(dated(spark, data_dir))


def days_between_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the customer's previous line, for every dated line."""
    return features.days_between_purchases(dated(spark, data_dir))


def basket_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity times the customer's distinct category count, for every line."""
    return features.basket_variety(lines(spark, data_dir))


def monthly_sales_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar month's total sales on every dated line."""
    return features.monthly_sales_feature(dated(spark, data_dir))


def seasonal_average_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month number's mean line sales on every dated line."""
    return features.seasonal_average_feature(dated(spark, data_dir))


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every dated line in sale-date order."""
    return features.time_index(dated(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Walk-forward test fold of every dated line."""
    return features.walk_forward_folds(dated(spark, data_dir), folds)
