"""Jobs that chain whole analyses: feature table, model comparison and the two end-to-end runs."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import features as feat
from basketry.operators import metrics
from basketry.operators import models as mdl
from basketry.operators import trends
from basketry.operators.cleaning import impute_knn
from basketry.operators.customers import standardize
from basketry.operators.forecasts import additive_forecast
from basketry.operators.neighbors import smote
from basketry.operators.splits import stratified_split, train_test_split
from basketry.plans import (
    channels, churn, cleaning, demand, forecasting, ingest, outlook, promotions, segments, stats,
    timeseries, trends as trend_jobs, value,
)
from basketry.plans.common import dated, output_dir, side_by_side
from basketry.sources.tables import write_report, write_table

LINE_KEY = ["transaction_id", "line_number"]


def feature_engineering_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build and write the line feature table.

    Per dated line: calendar parts, the month's and the month number's sales,
    the customer's lifetime value, days since the previous line, basket
    variety, neighbour-filled quantity, price, discount and distance, and the
    numeric features standardized (ids and labels excluded).
    """
    base = output_dir(spark, "feature_engineering", out)
    sale_lines = write_report(spark, dated(spark, data_dir).select(
        *LINE_KEY, "customer_id", "sale_date", "transaction_date", "product_id", "product_category", *cleaning.KNN_COLUMNS), f"{base}/lines")
    # Lines are only joined to months, customers and customers' days, and once to their filled values.
    table = feat.date_features(sale_lines.select(*LINE_KEY, "customer_id", "sale_date", "quantity"))
    table = feat.monthly_sales_feature(sale_lines, onto=table)
    table = feat.seasonal_average_feature(sale_lines, onto=table)
    table = table.join(feat.lifetime_value(sale_lines).select("customer_id", "customer_lifetime_value"), "customer_id")
    table = feat.days_between_purchases(sale_lines, onto=table)
    table = feat.basket_variety(sale_lines, onto=table).drop("quantity")
    filled = impute_knn(sale_lines, cleaning.KNN_COLUMNS, LINE_KEY, ["product_id", "transaction_date"])
    scaled_cols = ["month_sales", "seasonal_avg_sales", "customer_lifetime_value", "days_since_previous",
                   "basket_variety", *cleaning.KNN_COLUMNS]
    # Scaling reads the table twice.
    table = write_report(spark, table.join(filled, LINE_KEY), f"{base}/unscaled")
    scaled, _ = standardize(table.withColumns({c: F.col(c).cast("double") for c in scaled_cols}), scaled_cols)
    return write_report(spark, scaled, f"{base}/line_features")


def _classification_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    rows = churn.training_rows(churn.churn_features(spark, data_dir), churn.CHURN_FEATURES)
    split = mdl.sized_for_fitting(stratified_split(rows.select("customer_id", "churn", *churn.CHURN_FEATURES),
                                                   "customer_id", "churn", 0.2, 42), mdl.WIDE_ROWS).persist()
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    synthetic = smote(train, "customer_id", "churn", churn.CHURN_FEATURES, 5, 42)
    balanced = (train.select("customer_id", "churn", *churn.CHURN_FEATURES)
                .unionByName(synthetic.withColumnRenamed("source_customer_id", "customer_id"))
                .withColumn("label", F.col("churn").cast("double")))
    stats_ = mdl.population_stats(train, churn.CHURN_FEATURES)
    counts = {r["churn"]: r["n"] for r in train.groupBy("churn").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    weighted = train.withColumn("label", F.col("churn").cast("double")).withColumn(
        "weight", F.when(F.col("churn") == 1, total / (2.0 * counts.get(1, 1))).otherwise(total / (2.0 * counts.get(0, 1))))
    majority = max(counts, key=lambda c: (counts[c], -c))
    out = []
    base_scored = test.withColumn("probability_1", F.lit(float(majority)))
    out.append(("classification", "baseline", mdl.binary_report(base_scored, "churn", zero_division=0.0)))
    logistic = mdl.classifier_pipeline("logistic", churn.CHURN_FEATURES, stats_, weightCol="weight").fit(weighted)
    out.append(("classification", "weighted_logistic",
                mdl.binary_report(mdl.positive_probability(logistic.transform(test)), "churn", zero_division=0.0)))
    for kind, params in (("forest", {"numTrees": 200}), ("boosted_shallow", {}), ("boosted_deep", {}),
                         ("svm", {"regParam": 1.0 / max(total, 1)})):
        model = mdl.classifier_pipeline(kind, churn.CHURN_FEATURES, stats_, **params).fit(balanced)
        out.append(("classification", kind,
                    mdl.binary_report(mdl.positive_probability(model.transform(test)), "churn", zero_division=0.0)))
    split.unpersist()
    return [(task, name, r["accuracy"], r["precision"], r["recall"], r["f1"], r["auc"], None, None, None)
            for task, name, r in out]


def _regression_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    daily = forecasting.day_indexed(trends.daily_sales(dated(spark, data_dir)))
    split = mdl.sized_for_fitting(train_test_split(daily, "ds", 0.2, 42)).persist()
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    rows = []
    mean = train.agg(F.avg("sales")).first()[0]
    candidates = {
        "baseline": test.withColumn("prediction", F.lit(float(mean))),
    }
    for name, reg in (("linear", LinearRegression(labelCol="sales")),
                      ("forest", RandomForestRegressor(labelCol="sales", numTrees=200, seed=42)),
                      ("boosted", GBTRegressor(labelCol="sales", seed=42))):
        pipe = Pipeline(stages=[VectorAssembler(inputCols=["day_index"], outputCol="features"), reg])
        candidates[name] = pipe.fit(train).transform(test)
    candidates["forecast"] = test.join(forecast_at(train, test), "ds")
    for name, scored in candidates.items():
        m = metrics.regression_metrics(scored, "sales", "prediction").first()
        rows.append(("regression", name, None, None, None, None, None, m["mae"], m["rmse"], m["r2"]))
    split.unpersist()
    return rows


def forecast_at(train: DataFrame, test: DataFrame) -> DataFrame:
    """Additive-model predictions for the test days, from a model fitted on the training days.

    Test days enter with no value, so the fit uses training days only.
    """
    history = train.select("ds", "sales").unionByName(
        test.select("ds", F.lit(None).cast("double").alias("sales")))
    fitted = additive_forecast(history, "ds", "sales", 0)
    return fitted.select("ds", F.col("yhat").alias("prediction"))


def model_comparison_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Classifiers (with oversampling) and regressors compared, each family on one split."""
    base = output_dir(spark, "model_comparison", out)
    rows = _classification_rows(spark, data_dir) + _regression_rows(spark, data_dir)
    report = spark.createDataFrame(rows, "task string, model string, accuracy double, precision double, "
                                         "recall double, f1 double, auc double, mae double, rmse double, r2 double")
    return write_report(spark, report, f"{base}/model_comparison")


def _stage(spark: SparkSession, name: str, frame: DataFrame, path: str) -> tuple:
    return (name, path, frame.count())


def full_analysis_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load, split and clean the export, then run every analysis stage and write its results.

    Stages: entities, cleaning, forecasting, trends, churn, promotion,
    segmentation, seasonality, value, pricing, channels and regions. Model searches
    use the same grids as the stand-alone jobs. The stages don't read each other's results, and the searches
    leave most of the cluster idle between their many short jobs, so all run side by side.
    """
    base = output_dir(spark, "full_analysis", out)
    jobs = {
        "churn": partial(churn.churn_prediction_run, model_root=f"{base}/models/churn"),
        "forecasting": forecasting.sales_forecast_run,
        "entities": ingest.split_retail_entities,
        "cleaning": cleaning.clean_retail_data,
        "trends": timeseries.sales_trends_run,
        "promotion": promotions.promotion_optimization_run,
        "segmentation": segments.customer_segmentation_run,
        "value": value.clv_prediction_run,
        "pricing": stats.price_sensitivity_run,
        "channels": channels.channel_comparison_run,
        "regions": outlook.segment_sales_trends,
    }

    def seasonality() -> tuple:
        path = f"{base}/seasonality"
        return _stage(spark, "seasonality", write_report(spark, trend_jobs.seasonality_summary(spark, data_dir), path), path)

    def run(name: str) -> tuple:
        return _stage(spark, name, jobs[name](spark, data_dir, out=f"{base}/{name}"), f"{base}/{name}")

    stages = side_by_side([*(partial(run, name) for name in jobs), seasonality], workers=4)
    return spark.createDataFrame(stages, "stage string, output string, row_count long")


def mllib_analysis_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the export, then a calendar ridge forecast, a logistic churn model and five audiences."""
    base = output_dir(spark, "mllib_analysis", out)
    stages = []
    cleaned = cleaning.clean_retail_data(spark, data_dir, out=f"{base}/cleaning")
    stages.append(_stage(spark, "cleaning", cleaned, f"{base}/cleaning"))
    ridge = demand.calendar_regression(spark, data_dir, out=f"{base}/calendar_regression")
    stages.append(_stage(spark, "calendar_regression", ridge, f"{base}/calendar_regression"))
    logistic = churn.churn_logistic(spark, data_dir, out=f"{base}/churn_logistic")
    stages.append(_stage(spark, "churn_logistic", logistic, f"{base}/churn_logistic"))
    audiences = segments.promotion_audiences(spark, data_dir)
    write_table(audiences, f"{base}/promotion_audiences")
    stages.append(_stage(spark, "promotion_audiences", audiences, f"{base}/promotion_audiences"))
    return spark.createDataFrame(stages, "stage string, output string, row_count long")
