"""Jobs: customers as they were known at every month's end, and the churn model tested on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import churn_history as history
from basketry.operators.lines import with_sales
from basketry.plans.common import dated, output_dir
from basketry.sources.tables import write_report


def churn_history_table(spark: SparkSession, data_dir: str, horizon: int = 30, out: str | None = None) -> DataFrame:
    """One written row per month's end and customer: purchases so far, and whether none follow within ``horizon`` days.

    Training data for models that look ahead. Months whose horizon isn't over yet are left out. Files are
    sorted by date, so that readers of one snapshot skip most of each.
    """
    base = output_dir(spark, "churn_history", out)
    months = write_report(spark, history.purchase_months(with_sales(dated(spark, data_dir))), f"{base}/purchase_months")
    last_sale = months.agg(F.max("last_day")).first()[0]
    if last_sale is not None:
        snapshots = history.churn_snapshots(months, history.last_snapshot(last_sale, horizon), horizon)
    else:
        snapshots = spark.createDataFrame([], "snapshot_date date, customer_id long, line_count long, avg_sales double, recency_days int, churned int")
    return write_report(spark, snapshots.sortWithinPartitions("snapshot_date"), f"{base}/snapshots")


def churn_backtest_run(spark: SparkSession, data_dir: str, horizon: int = 30, out: str | None = None) -> DataFrame:
    """Per month's end, how well a churn model of the months before ranks the customers who then stop buying."""
    base = output_dir(spark, "churn_backtest", out)
    snapshots = churn_history_table(spark, data_dir, horizon, f"{base}/history")
    return write_report(spark, history.churn_backtest(snapshots, horizon), f"{base}/backtest")
