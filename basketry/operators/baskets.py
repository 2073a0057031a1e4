"""What is bought together, and what discounts sell to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share transactions, and how much more often than by chance.

    A product counts once per transaction. Pairs come from a join on the transaction, which adaptive execution
    splits if one transaction is very large, and are counted in each task before they are shuffled.
    """
    baskets = lines.select("transaction_id", "product_id").distinct()
    other = baskets.select("transaction_id", F.col("product_id").alias("product_b"))
    pairs = (baskets.withColumnRenamed("product_id", "product_a").join(other, "transaction_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("transactions")))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    every = lines.agg(F.count_distinct("transaction_id").alias("_all"))
    share_of_a, share_of_b = F.col("transactions") / F.col("_n_a"), F.col("transactions") / F.col("_n_b")
    # ``every`` is one row.
    return (pairs.join(sold.withColumnsRenamed({"product_id": "product_a", "_n": "_n_a"}), "product_a")
            .join(sold.withColumnsRenamed({"product_id": "product_b", "_n": "_n_b"}), "product_b")
            .crossJoin(F.broadcast(every))
            .select("product_a", "product_b", "transactions", share_of_a.alias("share_of_a"), share_of_b.alias("share_of_b"),
                    (share_of_a * F.col("_all") / F.col("_n_b")).alias("lift")))


def audience_offers(lines: DataFrame, audiences: DataFrame) -> DataFrame:
    """Per audience and category, how many more units a line sells for each point of discount; the best category first.

    Lines are summed up per customer and category before they meet the audiences, so a customer with very many
    lines brings one row per category. Returned goods and lines without a discount or category are left out.
    """
    x, y = F.col("discount_applied"), F.col("quantity").cast("double")
    sums = {"n": F.count(F.lit(1)), "x": F.sum(x), "y": F.sum(y), "xx": F.sum(x * x), "xy": F.sum(x * y)}
    sold = (lines.where("product_category IS NOT NULL AND discount_applied IS NOT NULL AND quantity > 0")
            .groupBy("customer_id", "product_category")
            .agg(*[total.alias(f"_{name}") for name, total in sums.items()], F.min(x).alias("_low"), F.max(x).alias("_high")))
    groups = sold.join(audiences, "customer_id").groupBy("audience", "product_category").agg(
        *[F.sum(f"_{name}").alias(f"_{name}") for name in sums], F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    n, sx, sy, sxx, sxy = (F.col(f"_{name}") for name in sums)
    slope = F.when(F.col("_low") < F.col("_high"), (sxy - sx * sy / n) / (sxx - sx * sx / n))
    # One row per audience and category.
    order = Window.partitionBy("audience").orderBy(F.desc_nulls_last("discount_effect"), "product_category")
    return groups.select("audience", "product_category", n.alias("line_count"), (sx / n).alias("avg_discount"),
                         slope.alias("discount_effect")).withColumn("offer_rank", F.row_number().over(order))
