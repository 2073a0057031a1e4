"""Jobs: stock cover, price elasticity, regional demand, retention list and the shared customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import flag_yes, sum_or_zero
from basketry.functions.dates import parse_mdy
from basketry.operators import planning
from basketry.operators.levels import with_region
from basketry.operators.lines import with_sales
from basketry.plans.common import AS_OF, customers, dated, lines, output_dir
from basketry.plans.segments import customer_segments
from basketry.sources.tables import read_table, write_report


def inventory_planning_run(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Days that each product's stock lasts at the pace of all sales so far, and the units that will expire unsold."""
    base = output_dir(spark, "inventory_planning", out)
    sold = write_report(spark, dated(spark, data_dir).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.min("sale_date").alias("first"), F.max("sale_date").alias("last")), f"{base}/units")
    period = sold.agg(F.min("first").alias("first"), F.max("last").alias("last")).first()
    days = planning.days_between(*period) if period["first"] else 1
    report = planning.stock_cover(read_table(spark, data_dir, "product_catalog"), sold.select("product_id", "units"), days, as_of)
    return write_report(spark, report, f"{base}/stock_cover")


def price_elasticity_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """How units per line react to price and discount, per product."""
    return write_report(spark, planning.price_elasticity(lines(spark, data_dir)),
                        f"{output_dir(spark, 'price_elasticity', out)}/elasticity")


def regional_demand_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """High- and low-demand products within each region and category."""
    located = with_region(lines(spark, data_dir), read_table(spark, data_dir, "store_directory"))
    return write_report(spark, planning.regional_demand(located), f"{output_dir(spark, 'regional_demand', out)}/demand")


def retention_priority_run(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """Customers who stopped buying over 30 days ago, most valuable first, with their consent to e-mail."""
    base = output_dir(spark, "retention_priority", out)
    sale_lines = write_report(spark, with_sales(dated(spark, data_dir)).select(
        "customer_id", "sale_date", "quantity", "unit_price"), f"{base}/lines")
    return write_report(spark, planning.customers_at_risk(sale_lines, customers(spark, data_dir), as_of), f"{base}/priorities")


def customer_feature_table(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out: str | None = None) -> DataFrame:
    """One row of features per current customer, for all models to share.

    Purchases come from one pass over the lines. The table is written sorted by customer, so readers of some
    customers skip most of it. Customers without purchases have counts and sums of 0 and no other purchase features;
    those with incomplete profiles have no segment.
    """
    day = F.col("sale_date")
    bought = with_sales(lines(spark, data_dir).withColumn("sale_date", parse_mdy("transaction_date")))
    purchases = bought.withColumn("sales", F.when(day.isNotNull(), F.col("sales"))).groupBy("customer_id").agg(
        F.count(day).alias("line_count"), sum_or_zero("sales").alias("total_spend"), F.avg("sales").alias("avg_sales"),
        F.datediff(F.lit(as_of).cast("date"), F.max(day)).alias("recency_days"), F.datediff(F.max(day), F.min(day)).alias("_span"),
        F.size(F.collect_set("product_category")).cast("long").alias("category_variety"))
    table = (customers(spark, data_dir).select("customer_id", "age", flag_yes("loyalty_program").alias("loyalty"), "churn")
             .join(purchases, "customer_id", "left").join(customer_segments(spark, data_dir), "customer_id", "left")
             .withColumn("customer_lifetime_value", F.col("avg_sales") * F.col("line_count") * F.col("_span") / 365.0)
             .na.fill(0, ["line_count", "total_spend", "category_variety"]))
    columns = ["customer_id", "age", "loyalty", "churn", "line_count", "total_spend", "avg_sales", "recency_days",
               "category_variety", "customer_lifetime_value", "segment"]
    return write_report(spark, table.select(*columns).sort("customer_id"),
                        f"{output_dir(spark, 'customer_features', out)}/customer_features")
