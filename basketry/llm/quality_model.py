"""Quality classifier: regularised quadratic discriminant over document statistics.

Every text becomes a short vector of transformed statistics (shares of kinds of
characters, word and line lengths, repetition). Each class has a mean and a
covariance, shrunk towards a multiple of the identity; a text's score is the logistic of
the difference of its two log densities, each a Mahalanobis distance computed
with the class's Cholesky factor, plus the log ratio of the class sizes.

Spark sums the moments of all labelled rows in one pass, so the fit reads every
label and the driver sees one small matrix per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from basketry.llm.texts import text_buffers, word_bounds
from basketry.session import new_run_dir

KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "space": b" \t\x0b\x0c\r", "line": b"\n", "stop": b".,;:?'\"()-", "shout": b"!", "bar": b"|", "mark": b"#*$%&<>@=_{}[]/\\^~`+",
}
NAMES = [*KINDS, "other"]
FEATURES = [*(f"{k}_share" for k in NAMES), "log_words", "word_length", "line_length", "distinct_words", "distinct_lines"]
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _distinct_share(content: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray,
                    n: int) -> np.ndarray:
    """Per row, the share of its pieces ``[start, end)`` that are different (by a 64-bit hash)."""
    if not len(starts):
        return np.ones(n)
    table = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    powers = np.cumprod(np.full(int((ends - starts).max()), _PRIME, np.uint64))
    place = np.arange(int((ends - starts).sum())) - np.repeat(np.cumsum(ends - starts) - (ends - starts), ends - starts)
    values = table[content[np.repeat(starts, ends - starts) + place]] * powers[place]
    hashes = np.add.reduceat(values, np.cumsum(ends - starts) - (ends - starts))
    order = np.lexsort((hashes, rows))
    first = np.ones(len(order), bool)
    first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    return np.bincount(rows[order][first], minlength=n) / np.maximum(np.bincount(rows, minlength=n), 1)


def text_features(column: pa.Array) -> np.ndarray:
    """The matrix of ``FEATURES``, one row per text; an empty text has zero shares and lengths."""
    kinds = np.full(256, len(KINDS), np.int64)
    for i, members in enumerate(KINDS.values()):
        kinds[list(members)] = i
    out = np.zeros((len(column), len(FEATURES)))
    width = len(NAMES)
    for row, content, offsets in text_buffers(column):
        n, sizes = len(offsets) - 1, np.diff(offsets)
        owner = np.repeat(np.arange(n) * width, sizes)
        counts = np.bincount(owner + kinds[content], minlength=n * width).reshape(n, width)
        starts, ends, rows = word_bounds(content, offsets)
        words = np.bincount(rows, minlength=n)
        breaks = np.flatnonzero(content == 10)
        line_starts = np.union1d(offsets[:-1][sizes > 0], breaks + 1)
        line_starts = line_starts[line_starts < len(content)]
        line_ends = np.append(line_starts[1:], len(content))
        line_rows = np.searchsorted(offsets, line_starts, side="right") - 1
        part = out[row:row + n]
        part[:, :width] = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
        part[:, width] = np.log1p(words)
        part[:, width + 1] = np.log1p(np.bincount(rows, ends - starts, minlength=n) / np.maximum(words, 1))
        part[:, width + 2] = np.log1p(words / (counts[:, NAMES.index("line")] + 1))
        part[:, width + 3] = _distinct_share(content, starts, ends, rows, n)
        part[:, width + 4] = _distinct_share(content, line_starts, line_ends, line_rows, n)
    return out


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """``FEATURES`` of each text."""
    matrix = text_features(texts)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@dataclass(frozen=True)
class QualityModel:
    """Per class its mean, lower Cholesky factor and log size, over centred and scaled features."""

    center: np.ndarray
    scale: np.ndarray
    classes: dict[int, tuple[np.ndarray, np.ndarray, float]]
    reliable_words: float

    def transform(self, features: np.ndarray) -> np.ndarray:
        return _transform(features, self.center, self.scale, self.reliable_words)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1; the one known class's label if there is only one, 0.5 if none."""
        if len(self.classes) < 2:
            return np.full(len(features), float(next(iter(self.classes), 0.5)))
        inputs, density = self.transform(features), {}
        for label, (mean, factor, log_size) in self.classes.items():
            whitened = np.linalg.solve(factor, (inputs - mean).T)
            density[label] = log_size - 0.5 * (whitened**2).sum(axis=0) - np.log(np.diag(factor)).sum()
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -700, 700)))


def _transform(features: np.ndarray, center: np.ndarray, scale: np.ndarray, reliable_words: float) -> np.ndarray:
    """Centre and scale; statistics of few words are pulled to the mean, and length itself is left out."""
    length = FEATURES.index("log_words")
    words = np.expm1(features[:, [length]])
    weight = words / (words + reliable_words) if reliable_words else 1.0
    return np.delete((features - center) / scale * weight, length, axis=1)


def _moments(rows: DataFrame, transform) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per label the count, sum and sum of outer products of ``transform(features)`` over all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            labels = np.asarray(batch.column("label"))
            values = transform(np.stack(batch.column("features").to_numpy(zero_copy_only=False)))
            values = np.hstack([np.ones((len(values), 1)), values])
            for label in np.unique(labels):
                own = values[labels == label]
                sums[int(label)] = sums.get(int(label), 0) + own.T @ own
        for label, total in sums.items():
            n = total.size
            yield pa.RecordBatch.from_pydict({"label": np.full(n, label, np.int32), "cell": np.arange(n, dtype=np.int32),
                                              "value": total.ravel()})

    cells = (rows.mapInArrow(partial, "label int, cell int, value double")
             .groupBy("label", "cell").agg(F.sum("value").alias("value")).toPandas())
    out = {}
    for label, own in cells.groupby("label"):
        square = own.sort_values("cell")["value"].to_numpy()
        square = square.reshape(int(len(square) ** 0.5), -1)
        out[int(label)] = (square[0, 0], square[0, 1:], square[1:, 1:])
    return out


def fit_quality_model(rows: DataFrame, shrinkage: float = 0.1, reliable_words: float = 10.0) -> QualityModel:
    """Fit from ``rows`` of ``features`` and ``label`` (0 or 1); rows with a null label are left out.

    ``shrinkage`` is the part of each covariance replaced by its mean variance
    on the diagonal. Statistics of a text with ``reliable_words`` words count half.
    """
    rows = rows.where("label IN (0, 1)").select(F.col("label").cast("int").alias("label"), "features")
    raw = _moments(rows, lambda features: features)
    if not raw:
        return QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), {}, reliable_words)
    n = sum(x[0] for x in raw.values())
    center = sum(x[1] for x in raw.values()) / n
    spread = np.sqrt(np.maximum(np.diag(sum(x[2] for x in raw.values())) / n - center**2, 0))
    scale = np.where(spread > 1e-6, spread, 1.0)
    classes = {}
    for label, (size, total, outer) in _moments(rows, lambda f: _transform(f, center, scale, reliable_words)).items():
        mean = total / size
        covariance = outer / size - np.outer(mean, mean)
        even = max(np.trace(covariance) / len(mean), 1e-3)
        shrunk = (1 - shrinkage) * covariance + shrinkage * even * np.eye(len(mean))
        classes[label] = (mean, np.linalg.cholesky(shrunk), float(np.log(size)))
    return QualityModel(center, scale, classes, reliable_words)


def quality_score(model: QualityModel, features: str = "features"):
    """Column: the probability that a text with these ``features`` has label 1."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.float64())
        return pa.array(model.score(np.stack(column.to_numpy(zero_copy_only=False))))

    return score(F.col(features))


def held_out(doc_id: str = "doc_id"):
    """Column: true for the fifth of the documents, by a checksum of the id, that training never sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_labels(labels: DataFrame) -> DataFrame:
    """One label per document outside the held-out fifth; of contradicting labels the higher counts."""
    return (labels.where(~held_out()).where("quality IN (0, 1)")
            .groupBy("doc_id").agg(F.max("quality").alias("label")))


def score_document_quality(spark, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; learn from the labels of four fifths of them.

    Null and empty texts get the score of a text without evidence, close to the
    share of label 1. Returns doc_id, held_out, score and predicted.
    """
    path = f"{new_run_dir(spark, 'quality_model')}/features"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    documents.select("doc_id", text_statistics("text").alias("features")).write.parquet(path)
    features = spark.read.parquet(path)
    labels = training_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    model = fit_quality_model(features.join(labels, "doc_id"))
    return (features.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with the columns of ``docs``.

    Labels meet the statistics of the texts, not the texts, so no text is moved.
    """
    path = f"{new_run_dir(docs.sparkSession, 'quality_model')}/training"
    docs.where(~held_out()).select("doc_id", text_statistics("text").alias("features")).write.parquet(path)
    model = fit_quality_model(docs.sparkSession.read.parquet(path).join(training_labels(labels), "doc_id"))
    scored = docs.withColumn("_quality_features", text_statistics("text"))
    return scored.where(quality_score(model, "_quality_features") >= threshold).select(*docs.columns)
