"""Jobs: audits of the stored churn label and naive baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import metrics
from basketry.operators.customers import recency_scores
from basketry.operators.lines import customer_purchase_metrics
from basketry.operators.trends import daily_sales
from basketry.plans.common import AS_OF, dated, labelled_customers


def _recency_rule(spark: SparkSession, data_dir: str, as_of: str, days: int = 30) -> DataFrame:
    scored = recency_scores(labelled_customers(spark, data_dir),
                            customer_purchase_metrics(dated(spark, data_dir), as_of))
    return scored.withColumn("predicted", F.when(F.col("recency_days") > days, 1).otherwise(0))


def churn_label_confusion(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Confusion counts of the stored churn flag against the 30-day recency rule."""
    return metrics.confusion_matrix(_recency_rule(spark, data_dir, as_of), "churn", "predicted")


def churn_label_metrics(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Accuracy, precision, recall and F1 of the 30-day recency rule."""
    return metrics.classification_metrics(_recency_rule(spark, data_dir, as_of), "churn", "predicted")


def recency_churn_roc(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """ROC points of recency as a churn score."""
    scored = _recency_rule(spark, data_dir, as_of).where("recency_days IS NOT NULL")
    return metrics.roc_curve(scored, "churn", "recency_days").withColumn(
        "threshold", F.col("threshold").cast("int"))


def recency_churn_auc(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Area under the ROC curve of recency as a churn score."""
    scored = _recency_rule(spark, data_dir, as_of).where("recency_days IS NOT NULL")
    return metrics.roc_auc(scored, "churn", "recency_days")


def baseline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority churn class with its accuracy, and mean daily sales with its RMSE."""
    labelled = labelled_customers(spark, data_dir)
    counts = labelled.groupBy("churn").agg(F.count(F.lit(1)).alias("n"))
    churn = counts.agg(
        F.max_by("churn", F.struct("n", (-F.col("churn")).alias("_c"))).cast("double").alias("prediction"),
        (F.max("n") / F.sum("n")).alias("score"))
    daily = daily_sales(dated(spark, data_dir))
    sales = daily.agg(F.avg("sales").alias("prediction"), F.stddev_pop("sales").alias("score"))
    return (churn.select(F.lit("churn").alias("task"), "prediction", "score")
            .unionByName(sales.select(F.lit("daily_sales").alias("task"), "prediction", "score")))
