"""Suggestions: what every customer must get, and taste that made-up customers share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import recommend
from basketry.plans.recommendations import product_recommendation_run


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_every_customer_gets_new_products(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    found = product_recommendation_run(spark, data_dir, out=str(tmp_path)).toPandas()
    bought = spark.read.parquet(f"{data_dir}/retail_records.parquet").select("customer_id", "product_id").distinct().toPandas()
    products = bought.product_id.nunique()
    wanted = (products - bought.groupby("customer_id").size()).clip(upper=5)
    assert found.groupby("customer_id").size().to_dict() == wanted[wanted > 0].to_dict()
    assert found.merge(bought, on=["customer_id", "product_id"]).empty and found.score.notna().all()
    assert not found.duplicated(["customer_id", "product_id"]).any() and set(found.product_id) <= set(bought.product_id)
    expected = found.sort_values(["customer_id", "score", "product_id"], ascending=[True, False, True])
    assert (expected.groupby("customer_id").cumcount() + 1 == expected["rank"]).all()
    share = spark.read.parquet(f"{tmp_path}/held_out_share").first()
    assert share.held_out > 0 and 0 <= share.suggested_share <= 1 and 0 <= share.best_seller_share <= 1


def test_suggestions_follow_taste(spark):
    """Made-up customers buy 6 of 10 products of their own half; one bought everything and gets nothing."""
    rows = [(c, 10 * (c % 2) + (c // 2 + i * (1 + c % 3)) % 10) for c in range(60) for i in range(6)] + [(99, p) for p in range(20)]
    lines = spark.createDataFrame(rows, "customer_id long, product_id long")
    purchases = recommend.numbered_purchases(lines.union(lines))
    found = recommend.suggest(purchases, recommend.factors(purchases, 4, 1), 3)
    assert found.where("customer_id = 99").isEmpty()
    own = found.agg(F.avg((F.floor(F.col("product_id") / 10) == F.col("customer_id") % 2).cast("int"))).first()[0]
    assert own > 0.9
    assert recommend.held_out_share(purchases, 3, 4, 1).first().suggested_share > 0.3
