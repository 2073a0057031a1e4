"""Figures for buying, pricing and campaigns: stock cover, elasticities, demand by region, customers at risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import safe_slope
from basketry.functions.dates import parse_mdy
from basketry.operators.features import lifetime_value
from basketry.operators.ordering import global_index


def stock_cover(catalog: DataFrame, units: DataFrame, days: int, as_of: str) -> DataFrame:
    """How long each catalog product's stock lasts, and how much of it will expire unsold.

    ``units`` has the ``units`` sold per ``product_id`` over ``days`` days. A product listed more than once has its
    largest stock and its earliest readable expiry date. Products that sell nothing, or take back more than they sell,
    have no cover to state; all their stock will expire if they have a date.
    """
    products = catalog.groupBy("product_id").agg(
        F.max("product_stock").alias("product_stock"), F.min(parse_mdy("product_expiry_date")).alias("expiry_date"))
    daily = F.greatest(F.coalesce(F.col("units"), F.lit(0)) / F.lit(float(days)), F.lit(0.0))
    left = F.greatest(F.datediff("expiry_date", F.lit(as_of).cast("date")), F.lit(0))
    unsold = F.col("product_stock") - F.col("daily_units") * left
    return (products.join(units, "product_id", "left").withColumn("daily_units", daily)
            .select("product_id", "product_stock", "expiry_date", "daily_units",
                    F.when(F.col("daily_units") > 0, F.col("product_stock") / F.col("daily_units")).alias("days_of_cover"),
                    F.when(unsold.isNotNull() & F.col("expiry_date").isNotNull(), F.greatest(unsold, F.lit(0.0))).alias("expiring_units")))


def price_elasticity(lines: DataFrame) -> DataFrame:
    """Per product, how the logarithm of a line's quantity moves with that of its price, and with its discount.

    Returned goods and lines without a price have no logarithm and are left out. A slope is null where its driver
    never changes.
    """
    sold = lines.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    units, price = F.log(F.col("quantity").cast("double")), F.log("unit_price")

    def slope(driver, changes: str):
        return F.when(F.min(changes) < F.max(changes), safe_slope(units, driver))

    return sold.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), slope(price, "unit_price").alias("price_elasticity"),
        slope(F.col("discount_applied"), "discount_applied").alias("discount_effect"))


def regional_demand(located: DataFrame) -> DataFrame:
    """Units sold per region, category and product, held against the mean product of that region and category."""
    group = ["region", "product_category"]
    units = (located.where(F.col("region").isNotNull() & F.col("product_category").isNotNull()).groupBy(*group, "product_id")
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units_sold")))
    return units.join(units.groupBy(*group).agg(F.avg("units_sold").alias("mean_units")), group).select(
        *group, "product_id", "units_sold", "mean_units",
        F.when(F.col("units_sold") > F.col("mean_units"), "high").otherwise("low").alias("demand"))


def customers_at_risk(dated: DataFrame, profiles: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Customers who haven't bought for over ``days`` days, numbered from the most valuable on.

    Customers without a known value come last, equal ones by lower id. Positions come from a distributed sort.
    """
    last = dated.groupBy("customer_id").agg(F.datediff(F.lit(as_of).cast("date"), F.max("sale_date")).alias("recency_days"))
    late = (last.where(F.col("recency_days") > days)
            .join(lifetime_value(dated).select("customer_id", "customer_lifetime_value"), "customer_id")
            .join(profiles.select("customer_id", "email_subscriptions"), "customer_id", "left")
            .withColumn("_order", F.coalesce(-F.col("customer_lifetime_value"), F.lit(float("inf")))))
    return global_index(late, ["_order", "customer_id"], "_position").select(
        "customer_id", "recency_days", "customer_lifetime_value", "email_subscriptions",
        (F.col("_position") + 1).cast("long").alias("priority"))


def days_between(first: dt.date, last: dt.date) -> int:
    """Calendar days from ``first`` to ``last``, both included."""
    return (last - first).days + 1
