"""Jobs whose output is left open, checked against exact counterparts and the laws they must keep."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from basketry.plans import customers, products
from tests.compare import duckdb_frame

CURRENT = """
SELECT * FROM customer_profiles
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
"""


def test_sample_cap_is_capped_subset_and_repeatable(spark, sf001):
    current = duckdb_frame(CURRENT, sf001)
    small = customers.sample_cap(spark, sf001, n=50).toPandas()
    again = customers.sample_cap(spark, sf001, n=50).toPandas()
    assert len(small) == 50 and small["customer_id"].is_unique
    assert set(small["customer_id"]) <= set(current["customer_id"])
    assert sorted(small["customer_id"]) == sorted(again["customer_id"])
    assert customers.sample_cap(spark, sf001).count() == len(current)


def test_stratified_split_and_folds(spark, odd):
    split = customers.stratified_split(spark, odd).toPandas()
    for _, grp in split.groupby("churn"):
        assert abs((grp["split"] == "test").sum() - 0.2 * len(grp)) <= 1
    folds = customers.kfold_assign(spark, odd).toPandas()
    for _, grp in folds.groupby("churn"):
        sizes = grp["fold"].value_counts()
        assert set(sizes.index) <= set(range(5)) and sizes.max() - sizes.min() <= 1


def test_category_quantiles_approx_rank_error(spark, odd):
    got = products.category_sales_quantiles_approx(spark, odd).toPandas()
    values = duckdb_frame("""
        SELECT product_category, total_sales FROM (SELECT DISTINCT * FROM retail_records)
        WHERE product_category IS NOT NULL AND total_sales IS NOT NULL""", odd)
    for _, row in got.iterrows():
        v = np.sort(values.loc[values["product_category"] == row["product_category"], "total_sales"].to_numpy())
        assert row["value_count"] == len(v)
        assert row["q1"] <= row["median"] <= row["q3"]
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo, hi = np.searchsorted(v, row[name], "left"), np.searchsorted(v, row[name], "right")
            target = q * (len(v) - 1)
            assert lo <= target + 0.01 * len(v) + 1 and hi - 1 >= target - 0.01 * len(v) - 1


def _nearest_centroid_holds(df: pd.DataFrame, cols: list[str], label: str) -> bool:
    centres = df.groupby(label)[cols].mean()
    x = df[cols].to_numpy()
    d = ((x[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(df)), [list(centres.index).index(v) for v in df[label]]]
    return bool((own <= d.min(axis=1) + 1e-9).all())
