"""Products that customers haven't bought yet, ranked by what customers with similar purchases bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.hashing import seeded_uniform
from basketry.operators.ordering import global_index

ROWS_AT_ONCE = 1024


def numbered_purchases(lines: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, product_id)`` with dense numbers ``user`` and ``item``, as the factorisation needs small integers."""
    bought = lines.select("customer_id", "product_id").distinct()
    for key, number in (("customer_id", "user"), ("product_id", "item")):
        numbers = global_index(bought.select(key).distinct(), [key], number).withColumn(number, F.col(number).cast("int"))
        bought = bought.join(numbers, key)
    return bought


def factors(purchases: DataFrame, rank: int, seed: int):
    """Implicit-feedback factors of customers and products (Hu, Koren and Volinsky 2008).

    Stronger regularisation finds more held-out purchases where taste differs little, but only by offering the same
    best-sellers to nearly everybody.
    """
    als = ALS(userCol="user", itemCol="item", ratingCol="_one", implicitPrefs=True, rank=rank, alpha=5.0, regParam=0.3, seed=seed)
    return als.fit(purchases.select("user", "item", F.lit(1.0).alias("_one")))


def suggest(purchases: DataFrame, model, n: int) -> DataFrame:
    """The ``n`` products with the highest score that each customer hasn't bought, or all if there are fewer.

    Every task gets the products' factors, whose number is that of the catalog and doesn't grow with sales or customers.
    Each customer is one row with the list of their products, so it is no longer than the catalog either.
    """
    spark = purchases.sparkSession
    items = (model.itemFactors.withColumnRenamed("id", "item").join(purchases.select("item", "product_id").distinct(), "item")
             .select("item", "product_id", "features").toPandas().sort_values("product_id"))
    place = pd.Series(np.arange(len(items)), items["item"].to_numpy())
    shared = spark.sparkContext.broadcast((items["product_id"].to_numpy(), np.array(items["features"].tolist(), np.float32), place))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products, weights, place_of = shared.value
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start:start + ROWS_AT_ONCE]
                scores = np.array(rows["features"].tolist(), np.float32) @ weights.T
                owner = np.repeat(np.arange(len(rows)), rows["items"].map(len))
                known = place_of.reindex(np.concatenate(rows["items"].to_list())).to_numpy()
                scores[owner[~np.isnan(known)], known[~np.isnan(known)].astype(int)] = -np.inf
                kept = min(n, len(products))
                top = np.sort(np.argpartition(-scores, kept - 1, axis=1)[:, :kept], axis=1)
                found = np.take_along_axis(scores, top, axis=1)
                order = np.argsort(-found, axis=1, kind="stable")  # equal scores keep the order of the product ids
                top, found = np.take_along_axis(top, order, axis=1), np.take_along_axis(found, order, axis=1)
                result = pd.DataFrame({
                    "customer_id": np.repeat(rows["customer_id"].to_numpy(), kept), "rank": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows)),
                    "product_id": products[top.ravel()], "score": found.ravel().astype(float)})
                yield result[np.isfinite(result["score"])]

    bought = purchases.groupBy("customer_id", F.col("user").alias("id")).agg(F.collect_list("item").alias("items"))
    return bought.join(model.userFactors, "id").select("customer_id", "items", "features").mapInPandas(
        best, "customer_id long, rank int, product_id long, score double")


def held_out_share(purchases: DataFrame, n: int, rank: int, seed: int, share: float = 0.1) -> DataFrame:
    """One row: the part of held-out purchases that is among ``n`` suggestions, and among the ``n`` best-selling other products.

    A random ``share`` of all purchases is kept from the model. Customers and products that have no other
    purchase can't be judged and are left out.
    """
    draw = seeded_uniform(seed, "customer_id", "product_id")
    known, hidden = purchases.where(draw >= share), purchases.where(draw < share)
    hidden = (hidden.join(known.select("customer_id").distinct(), "customer_id", "left_semi")
              .join(known.select("product_id").distinct(), "product_id", "left_semi").select("customer_id", "product_id"))
    suggested = suggest(known, factors(known, rank, seed), n).select("customer_id", "product_id", F.lit(1).alias("_suggested"))
    # A best-seller counts if fewer than ``n`` products that sell better are new to the customer.
    sales = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("_sold"))
    order = [row.product_id for row in sales.orderBy(F.desc("_sold"), "product_id").collect()]  # no longer than the catalog
    places = purchases.sparkSession.createDataFrame(list(enumerate(order)), "_place int, product_id long")
    held = known.join(places, "product_id").groupBy("customer_id").agg(F.collect_list("_place").alias("_held"))
    new = F.col("_place") - F.size(F.filter("_held", lambda place: place < F.col("_place")))
    return (hidden.join(suggested, ["customer_id", "product_id"], "left").join(places, "product_id").join(held, "customer_id")
            .agg(F.count(F.lit(1)).alias("held_out"), F.avg(F.coalesce("_suggested", F.lit(0))).alias("suggested_share"),
                 F.avg((new < n).cast("int")).alias("best_seller_share")))
