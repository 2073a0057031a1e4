"""Model building blocks on MLlib: scaling stages, kernel features, classifiers and scoring.

Scaling is a ``SQLTransformer`` with the training statistics written into its
statement, so a saved ``PipelineModel`` carries its scaler and scores new
rows exactly as it scored the training rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import metrics

MAX_TREE_DEPTH = 30  # MLlib's deepest tree; stands in for "unlimited"
WIDE_ROWS = 50_000  # rows of a partition when a fit widens each to hundreds of features


def population_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, from one aggregate."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (float(row[f"m_{c}"] or 0.0), float(row[f"s_{c}"] or 0.0)) for c in cols}


def scaling_stage(stats: dict[str, tuple[float, float]], prefix: str = "z_") -> SQLTransformer:
    """Columns ``z_<c> = (c - mean) / sd`` (0 for a constant column) with fixed statistics."""
    exprs = []
    for c, (mean, sd) in stats.items():
        if sd > 0:
            exprs.append(f"(CAST({c} AS DOUBLE) - ({mean!r})) / ({sd!r}) AS {prefix}{c}")
        else:
            exprs.append(f"CAST(0.0 AS DOUBLE) AS {prefix}{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


class FourierFeatures(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Random Fourier features approximating an RBF kernel ``exp(-gamma * |x - y|^2)``.

    Rahimi and Recht (2007): ``sqrt(2/D) * cos(w . x + b)`` with rows ``w``
    drawn from ``N(0, 2 gamma)`` and ``b`` uniform on ``[0, 2 pi)``. The
    projection is an array literal applied with higher-order functions, so
    the generated code stays small whatever the number of components.
    """

    weights = Param(Params._dummy(), "weights", "projection rows", TypeConverters.toList)
    offsets = Param(Params._dummy(), "offsets", "phase offsets", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, weights=None, offsets=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w = [[float(v) for v in row] for row in self.getOrDefault(self.weights)]
        b = [float(v) for v in self.getOrDefault(self.offsets)]
        scale = math.sqrt(2.0 / len(b))
        x = F.array(*[F.col(c).cast("double") for c in self.getInputCols()])
        rows = F.arrays_zip(F.lit(w).alias("w"), F.lit(b).alias("b"))
        proj = F.transform(rows, lambda r: F.lit(scale) * F.cos(
            F.aggregate(F.zip_with(r["w"], x, lambda a, v: a * v), F.lit(0.0), lambda acc, v: acc + v)
            + r["b"]))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(proj))


def fourier_feature_stage(inputs: list[str], components: int, gamma: float, seed: int = 42,
                          out: str = "features") -> FourierFeatures:
    """A ``FourierFeatures`` stage with seeded random projections."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, len(inputs)))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return FourierFeatures(inputCols=inputs, outputCol=out, weights=w.tolist(), offsets=b.tolist())


def classifier(kind: str, features: str = "features", label: str = "label", seed: int = 42, **params):
    """An MLlib classifier by name; boosted presets follow the two boosting defaults."""
    if kind == "logistic":
        return LogisticRegression(featuresCol=features, labelCol=label, maxIter=100, **params)
    if kind == "forest":
        opts = {"numTrees": 100, "maxDepth": 10, **params}
        return RandomForestClassifier(featuresCol=features, labelCol=label, seed=seed, **opts)
    if kind == "boosted_shallow":
        opts = {"maxDepth": 3, "stepSize": 0.1, "maxIter": 100, **params}
        return GBTClassifier(featuresCol=features, labelCol=label, seed=seed, **opts)
    if kind == "boosted_deep":
        opts = {"maxDepth": 6, "stepSize": 0.3, "maxIter": 100, **params}
        return GBTClassifier(featuresCol=features, labelCol=label, seed=seed, **opts)
    if kind == "tree":
        return DecisionTreeClassifier(featuresCol=features, labelCol=label, seed=seed, **params)
    raise ValueError(f"unknown classifier {kind}")


def classifier_pipeline(kind: str, feature_cols: list[str], stats: dict[str, tuple[float, float]] | None,
                        label: str = "label", seed: int = 42, **params) -> Pipeline:
    """Scale (when ``stats`` are given), assemble and classify."""
    stages = []
    cols = feature_cols
    if stats is not None:
        stages.append(scaling_stage(stats))
        cols = [f"z_{c}" for c in feature_cols]
    if kind == "svm":
        gamma = params.pop("gamma", 1.0 / len(cols))
        comps = params.pop("components", 200)
        reg = params.pop("regParam", 1e-3)
        stages += [fourier_feature_stage(cols, comps, gamma, seed),
                   LinearSVC(featuresCol="features", labelCol=label, regParam=reg, maxIter=100, standardization=False,
                             rawPredictionCol="svm_margin", predictionCol="svm_prediction"),
                   # Platt scaling: a logistic model on the SVM margin gives probabilities.
                   LogisticRegression(featuresCol="svm_margin", labelCol=label, regParam=1e-6)]
        return Pipeline(stages=stages)
    stages += [VectorAssembler(inputCols=cols, outputCol="features"),
               classifier(kind, "features", label, seed, **params)]
    return Pipeline(stages=stages)


def positive_probability(scored: DataFrame, out: str = "probability_1") -> DataFrame:
    """Class-1 probability as a double column."""
    return scored.withColumn(out, vector_to_array("probability")[1])


def score_ensemble(models: list[PipelineModel], df: DataFrame, key: str,
                   out: str = "probability_1") -> DataFrame:
    """Mean class-1 probability of several fitted pipelines, joined on ``key``."""
    scored = None
    for i, model in enumerate(models):
        p = positive_probability(model.transform(df)).select(key, F.col("probability_1").alias(f"_p{i}"))
        scored = p if scored is None else scored.join(p, key)
    mean = sum((F.col(f"_p{i}") for i in range(len(models))), F.lit(0.0)) / len(models)
    return df.join(scored.select(key, mean.alias(out)), key)


def binary_report(scored: DataFrame, label: str, prob: str = "probability_1",
                  zero_division: float = 1.0) -> dict[str, float | None]:
    """Accuracy, precision, recall, F1 (prediction at 0.5) and AUC from scores."""
    pred = scored.withColumn("_pred", F.when(F.col(prob) >= 0.5, 1).otherwise(0))
    m = metrics.classification_metrics(pred, label, "_pred", zero_division).first()
    auc = metrics.roc_auc(scored, label, prob).first()["auc"]
    return {"accuracy": m["accuracy"], "precision": m["precision"], "recall": m["recall"],
            "f1": m["f1"], "auc": auc}


def save_ensemble(models: list[PipelineModel], path: str) -> None:
    """Save one or more fitted pipelines whose mean probability is the score."""
    for i, model in enumerate(models):
        model.write().save(f"{path}/member_{i}")


def load_ensemble(spark: SparkSession, path: str) -> list[PipelineModel]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(root)
                   if s.getPath().getName().startswith("member_"))
    return [PipelineModel.load(f"{path}/{n}") for n in names]


def assemble_features(df: DataFrame, cols: list[str], scale: bool = False, out: str = "features") -> DataFrame:
    """Pack ``cols`` into a vector; with ``scale``, divide by the sample stddev without centring."""
    assembled = VectorAssembler(inputCols=cols, outputCol=out if not scale else f"_{out}_raw").transform(df)
    if not scale:
        return assembled
    scaler = StandardScaler(inputCol=f"_{out}_raw", outputCol=out, withMean=False, withStd=True)
    return scaler.fit(assembled).transform(assembled).drop(f"_{out}_raw")


def sized_for_fitting(df: DataFrame, rows_per_partition: int = 500_000, least_rows: int = 25_000) -> DataFrame:
    """Deal a training frame into no more than ``rows_per_partition`` rows each, over all cores if it fills them.

    Iterative MLlib fits launch jobs every iteration; on a small frame, tasks
    over many near-empty partitions cost more than the work, so none but the last gets fewer than ``least_rows``.
    Larger frames are shuffled, not coalesced, so that the query behind them keeps its own tasks. Rows
    are sorted within partitions to make seeded fits repeatable.
    """
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    wanted = max(math.ceil(n / rows_per_partition), min(cores, math.ceil(n / least_rows)))
    if wanted <= 1:
        return df.coalesce(1)
    return df.repartition(wanted).sortWithinPartitions(*df.columns)
