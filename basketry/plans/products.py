"""Jobs: product and category aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import products
from basketry.plans.common import dated, lines


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, revenue and mean line price per product."""
    return products.product_metrics(lines(spark, data_dir))


def product_promo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four promotion features per product."""
    return products.product_promo_features(lines(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category, largest first."""
    return products.category_sales(lines(spark, data_dir))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales, mean discount and mean price per month."""
    return products.monthly_demand(dated(spark, data_dir))


def average_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean basket size and value over all transactions."""
    return products.average_basket(lines(spark, data_dir))


def top_product_seasonality(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Month-number sales profile of the ``n`` best-selling products."""
    return products.top_product_seasonality(dated(spark, data_dir), n)


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories numbered by line count, most frequent first."""
    return products.index_category(lines(spark, data_dir))


def category_sales_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of stored line sales per category."""
    return products.category_quantiles_approx(lines(spark, data_dir))
