"""What was known of each customer at every month's end, and models that are trained on the past only."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.metrics import roc_auc_by

FEATURES = ("line_count", "avg_sales", "recency_days")


def purchase_months(dated: DataFrame) -> DataFrame:
    """Lines, sales, first and last day of each customer and month with purchases. ``dated`` has ``sales``."""
    return dated.groupBy("customer_id", F.last_day("sale_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("sales").alias("priced"), F.sum("sales").alias("sales"),
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))


def last_snapshot(last_sale: dt.date, horizon: int) -> dt.date:
    """The latest month's end whose following ``horizon`` days are over by ``last_sale``."""
    return (last_sale - dt.timedelta(days=horizon - 1)).replace(day=1) - dt.timedelta(days=1)


def churn_snapshots(months: DataFrame, until: dt.date, horizon: int) -> DataFrame:
    """A row per customer and month's end from their first purchase to ``until``.

    Nothing changes between two months with purchases, so each such month is repeated up to the next one. The first day
    of that next month tells whether the customer came back within ``horizon`` days. A customer has one row per month at most.
    """
    ordered = Window.partitionBy("customer_id").orderBy("month_end")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    known = months.select(
        "customer_id", "month_end", "last_day", F.sum("lines").over(so_far).alias("line_count"),
        F.try_divide(F.sum("sales").over(so_far), F.sum("priced").over(so_far)).alias("avg_sales"),
        F.lead("first_day").over(ordered).alias("_next"), F.lead("month_end").over(ordered).alias("_next_end"))
    until_day = F.lit(until)
    last = F.least(F.coalesce(F.last_day(F.add_months("_next_end", -1)), until_day), until_day)
    spread = known.where(F.col("month_end") <= until_day).withColumn(
        "_month", F.explode(F.sequence(F.trunc("month_end", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))))
    day = F.last_day("_month")
    back = F.coalesce(F.datediff("_next", day) <= horizon, F.lit(False))
    return spread.select(day.alias("snapshot_date"), "customer_id", "line_count", "avg_sales",
                         F.datediff(day, "last_day").alias("recency_days"), F.when(back, 0).otherwise(1).alias("churned"))


def discriminants(snapshots: DataFrame, horizon: int) -> list[tuple]:
    """A linear discriminant for every snapshot, learned from those whose outcome was known by then.

    Returns ``(snapshot_date, train_count, weights)``; weights are None while only one class is known. All models come
    from one pass: sums per snapshot and class are added up over time. They are bounded by the number of months.
    """
    x, size = F.col("_x"), len(FEATURES)
    rows = snapshots.groupBy("snapshot_date", "churned").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(x[i]) for i in range(size)]).alias("x"),
        F.array(*[F.sum(x[i] * x[j]) for i in range(size) for j in range(size)]).alias("xx")).collect()
    models = []
    for day in sorted({row.snapshot_date for row in rows}):
        past = [row for row in rows if row.snapshot_date + dt.timedelta(days=horizon) <= day]
        if not past:
            continue
        n, means, within, weights = sum(row.n for row in past), [], np.zeros((size, size)), None
        for label in (0, 1):
            group = [row for row in past if row.churned == label]
            if group:
                count, total = sum(row.n for row in group), np.sum([row.x for row in group], axis=0)
                means.append(total / count)
                within += np.sum([row.xx for row in group], axis=0).reshape(size, size) - np.outer(total, total) / count
        if len(means) == 2:
            # A little of the average variance keeps features that never change from breaking the solution.
            shrunk = within / n + np.eye(size) * (1e-6 * np.trace(within) / n + 1e-12)
            weights = [float(w) for w in np.linalg.solve(shrunk, means[1] - means[0])]
        models.append((day, n, weights))
    return models


def churn_backtest(snapshots: DataFrame, horizon: int) -> DataFrame:
    """How well a model of the past ranks the customers of each snapshot, beside plain recency."""
    counted = snapshots.where("avg_sales IS NOT NULL").withColumn(
        "_x", F.array(F.log1p("line_count"), F.asinh("avg_sales"), F.log1p("recency_days")))
    models = snapshots.sparkSession.createDataFrame(
        discriminants(counted, horizon), "snapshot_date date, train_count long, _weights array<double>")
    # One row per month.
    tested = counted.join(F.broadcast(models), "snapshot_date")
    score = sum((F.col("_weights")[i] * F.col("_x")[i] for i in range(1, len(FEATURES))), F.col("_weights")[0] * F.col("_x")[0])
    scores = tested.select("snapshot_date", "churned", F.inline(F.array(
        F.struct(F.lit("model").alias("by"), score.alias("score")),
        F.struct(F.lit("recency").alias("by"), F.col("recency_days").cast("double").alias("score")))))
    aucs = roc_auc_by(scores, ["snapshot_date", "by"], "churned", "score").groupBy("snapshot_date").agg(
        F.max(F.when(F.col("by") == "model", F.col("auc"))).alias("auc"),
        F.max(F.when(F.col("by") == "recency", F.col("auc"))).alias("recency_auc"))
    return (tested.groupBy("snapshot_date", "train_count").agg(F.count(F.lit(1)).alias("test_count"), F.avg("churned").alias("churn_rate"))
            .join(aucs, "snapshot_date", "left")
            .select("snapshot_date", "train_count", "test_count", "churn_rate", "auc", "recency_auc"))
