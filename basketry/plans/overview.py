"""Jobs: the managers' dashboard, store catchments, products bought together and offers per audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.dates import month_start
from basketry.operators import baskets
from basketry.operators.dashboard import sales_cube
from basketry.operators.levels import UNKNOWN, with_region
from basketry.operators.lines import with_sales
from basketry.operators.stores import store_catchment
from basketry.plans.common import dated, lines, output_dir
from basketry.plans.segments import promotion_audiences
from basketry.sources.tables import read_table, write_report


def executive_dashboard_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Sales, units, transactions and customers by month, region, category and channel, with every subtotal."""
    base = output_dir(spark, "executive_dashboard", out)
    located = with_sales(with_region(dated(spark, data_dir), read_table(spark, data_dir, "store_directory")))
    named = [F.coalesce(name, F.lit(UNKNOWN)).alias(name) for name in ("region", "product_category", "channel")]
    sold = write_report(spark, located.select("transaction_id", "customer_id", "quantity", "sales", month_start("sale_date").alias("month"), *named),
                        f"{base}/lines")
    return write_report(spark, sales_cube(sold, ["month", "region", "product_category", "channel"]), f"{base}/dashboard")


def store_catchment_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How far each store's customers come, and how many it shares with other stores."""
    report = store_catchment(with_sales(lines(spark, data_dir)), read_table(spark, data_dir, "store_directory"))
    return write_report(spark, report, f"{output_dir(spark, 'store_catchment', out)}/catchment")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same transactions, and how much more often than by chance."""
    return baskets.bought_together(lines(spark, data_dir))


def audience_offers_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per promotion audience, the categories in which discounts sell the most extra units."""
    base = output_dir(spark, "audience_offers", out)
    audiences = write_report(spark, promotion_audiences(spark, data_dir), f"{base}/audiences")
    return write_report(spark, baskets.audience_offers(lines(spark, data_dir), audiences), f"{base}/offers")
