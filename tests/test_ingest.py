"""Ingestion laws: the declared schema, idempotent reruns and snapshot merges."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from basketry.plans.customers import merge_snapshots, upsert_customer_dimension
from basketry.sources.tables import SchemaMismatch, read_table


def test_mismatched_export_is_rejected(spark, tiny):
    folder = tempfile.mkdtemp(prefix="bad-export-")
    raw = spark.read.parquet(f"{tiny}/retail_records.parquet")
    # Made up for the test: quantity delivered as text instead of an integer.
    raw.withColumn("quantity", F.col("quantity").cast("string")).write.parquet(f"{folder}/retail_records.parquet")
    with pytest.raises(SchemaMismatch, match="quantity"):
        read_table(spark, folder, "retail_records")


def test_snapshot_merges_in_parts_equal_one_merge(spark):
    t = dt.datetime
    rows = [(1, "Low", t(2021, 1, 1)), (2, "High", t(2021, 2, 1)), (1, "High", t(2021, 6, 1)),
            (3, None, t(2021, 3, 1)), (2, "Medium", t(2020, 1, 1))]
    schema = "customer_id long, app_usage string, updated_at timestamp_ntz"
    table = tempfile.mkdtemp(prefix="dimension-")
    upsert_customer_dimension(spark, spark.createDataFrame(rows[:2], schema), table)
    upsert_customer_dimension(spark, spark.createDataFrame(rows[2:], schema), table)
    stepwise = {r["customer_id"]: r["app_usage"] for r in
                upsert_customer_dimension(spark, spark.createDataFrame([], schema), table).collect()}
    at_once = {r["customer_id"]: r["app_usage"] for r in
               merge_snapshots(spark.createDataFrame([], schema), spark.createDataFrame(rows, schema)).collect()}
    assert stepwise == at_once == {1: "High", 2: "High", 3: None}
