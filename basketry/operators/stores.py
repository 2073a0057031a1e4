"""Where the customers of each store come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import sum_or_zero, trim_space
from basketry.operators.stats import median_by


def store_catchment(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Customers, customers shared with other stores, sales and median distance of every store of the directory.

    ``lines`` are distinct, with ``sales``. They are summed up per customer and store first, so how often somebody buys
    changes nothing but sales. Stores without lines have counts and sales of 0 and no distance.
    """
    known = stores.select("store_location")
    visits = (lines.withColumn("store_location", trim_space("store_location")).join(known, "store_location")
              .groupBy("customer_id", "store_location")
              .agg(F.sum("sales").alias("sales"), F.avg("distance_to_store").alias("distance")))
    # A customer has at most one row per store of the directory.
    visits = visits.withColumn("_stores", F.count(F.lit(1)).over(Window.partitionBy("customer_id")))
    totals = visits.groupBy("store_location").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_stores") > 1).alias("shared_customers"), sum_or_zero("sales").alias("sales"))
    distances = median_by(visits, "store_location", "distance", ["customer_id"], "median_distance")
    return (known.join(totals, "store_location", "left").join(distances, "store_location", "left")
            .na.fill(0, ["customers", "shared_customers", "sales"])
            .select("store_location", "customers", "shared_customers", "sales", "median_distance"))
