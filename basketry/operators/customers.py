"""Customer views: label audits, filters, samples, scaling, weights and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.hashing import seeded_order
from basketry.operators.ordering import global_index

SCALED_ATTRIBUTES = ("age", "membership_years", "transactions_count", "average_spent",
                     "days_since_last_purchase", "website_visits")
ONE_HOT_ATTRIBUTES = ("income_bracket", "app_usage", "social_media_engagement")


def churn_distribution(customers: DataFrame, label: str = "churn") -> DataFrame:
    """Count and share of customers per label value (null labels left out)."""
    counts = (customers.where(F.col(label).isNotNull()).groupBy(label)
              .agg(F.count(F.lit(1)).alias("customer_count")))
    # One row per class: the window over the whole result is tiny.
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("customer_count") / total)


def churn_by_age(customers: DataFrame) -> DataFrame:
    """Customer counts per (age, churn), both non-null."""
    return (customers.where(F.col("age").isNotNull() & F.col("churn").isNotNull())
            .groupBy("age", "churn").agg(F.count(F.lit(1)).alias("customer_count")))


def spend_frequency_filter(customers: DataFrame, max_count: int = 100,
                           max_spent: float = 500.0) -> DataFrame:
    """Customers within both inclusive plotting bounds; nulls are out of bounds."""
    return (customers.where((F.col("transactions_count") <= max_count)
                            & (F.col("average_spent") <= max_spent))
            .select("customer_id", "transactions_count", "average_spent"))


def sample_cap(df: DataFrame, key: str = "customer_id", n: int = 100000,
               seed: int = 42) -> DataFrame:
    """At most ``n`` rows without replacement, every row with equal chance.

    Rows are ranked by a seeded hash of the key and the first ``n`` kept, so
    the sample is fixed by seed and input whatever the partitioning. The
    ranking is the distributed global index, so no sample rows pass through
    the driver however large ``n`` is.
    """
    ranked = global_index(df.withColumn("_draw", seeded_order(seed, key)), ["_draw", key], "_rank")
    return ranked.where(F.col("_rank") < n).drop("_draw", "_rank")


def standardize(df: DataFrame, cols: tuple[str, ...] | list[str],
                stats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scale ``cols`` to zero mean and unit population stddev (0 when constant).

    Returns the scaled frame and the one-row statistics, which can be passed
    back as ``stats`` to scale other rows (test data) the same way.
    """
    if stats is None:
        stats = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols],
                       *[F.stddev_pop(c).alias(f"_sd_{c}") for c in cols])
    # ``stats`` has exactly one row.
    joined = df.crossJoin(F.broadcast(stats))
    scaled = {c: F.when(F.col(f"_sd_{c}") == 0, F.lit(0.0))
              .otherwise((F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}"))
              .cast("double") for c in cols}
    scaled = {c: F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(e)
              for c, e in scaled.items()}
    out = joined.withColumns(scaled).drop(*[c for c in stats.columns])
    return out, stats


def class_weights(df: DataFrame, label: str = "churn") -> DataFrame:
    """Balanced weights ``n / (classes * class_count)`` per label value."""
    counts = (df.where(F.col(label).isNotNull()).groupBy(label)
              .agg(F.count(F.lit(1)).alias("class_count")))
    everything = Window.partitionBy()
    return counts.withColumn(
        "weight", F.sum("class_count").over(everything)
        / (F.count(F.lit(1)).over(everything) * F.col("class_count")))


def one_hot_positions(customers: DataFrame, attributes=ONE_HOT_ATTRIBUTES,
                      key: str = "customer_id") -> DataFrame:
    """One row per customer and attribute: value (null as ``Unknown``), position, width.

    Distinct values are ordered by code point; the vocabulary table has one
    row per (attribute, value) and is joined back; adaptive execution
    broadcasts it when its measured size is small.
    """
    pairs = ", ".join(f"'{a}', CAST({a} AS STRING)" for a in attributes)
    long = customers.select(key, F.expr(f"stack({len(attributes)}, {pairs}) AS (attribute, value)"))
    long = long.withColumn("value", F.coalesce("value", F.lit("Unknown")))
    vocab = long.select("attribute", "value").distinct()
    by_attr = Window.partitionBy("attribute")
    vocab = (vocab.withColumn("position", (F.row_number().over(by_attr.orderBy("value")) - 1).cast("int"))
             .withColumn("width", F.count(F.lit(1)).over(by_attr).cast("int")))
    return long.join(vocab, ["attribute", "value"]).select(key, "attribute", "value",
                                                          "position", "width")


def recency_scores(customers: DataFrame, purchase_metrics: DataFrame,
                   label: str = "churn") -> DataFrame:
    """Labelled customers with their purchase recency (null without dated lines)."""
    return (customers.where(F.col(label).isNotNull()).select("customer_id", label)
            .join(purchase_metrics.select("customer_id", "recency_days"), "customer_id", "left"))


def score_drift(scores: DataFrame, run: str, score: str) -> DataFrame:
    """Rows of each run per band of ``score``, as count, share and change of share since the run before.

    Band b, 0 to 9, holds scores from b/10 to below (b+1)/10, and 1 is in band 9. Band -1
    holds what is no score: null, not a number or outside 0 to 1. Every run has all bands.
    """
    value = F.col(score)
    band = F.when(value.between(0, 1), F.least(F.floor(value * 10), F.lit(9))).otherwise(-1)
    counts = scores.select(run, band.alias("_band")).groupBy(run).agg(
        F.count(F.lit(1)).alias("_all"), F.array(*[F.count_if(F.col("_band") == b) for b in range(-1, 10)]).alias("_counts"))
    rows = counts.select(run, "_all", F.posexplode("_counts").alias("_place", "customer_count")).select(
        run, (F.col("_place") - 1).alias("band"), "customer_count", (F.col("customer_count") / F.col("_all")).alias("share"))
    before = F.lag("share").over(Window.partitionBy("band").orderBy(run))  # one row per run
    return rows.withColumn("share_change", F.col("share") - before)


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Active customers per cohort (month of first purchase) and months since, without gaps up to the latest month.

    ``purchases`` holds ``customer_id`` and ``month``, a month's first day. They are reduced to one row per
    customer and month before anything else, so a customer with many purchases weighs no more than others.
    """
    active = purchases.where("customer_id IS NOT NULL").distinct().withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_count"))
    latest = purchases.agg(F.max("month").alias("_latest"))
    # From here on the rows are bounded by the calendar.
    grid = (counts.where("months_since = 0").select("cohort", F.col("active_count").alias("customer_count"))
            .crossJoin(F.broadcast(latest))
            .select("cohort", "customer_count",
                    F.explode(F.sequence(F.lit(0), F.months_between("_latest", "cohort").cast("int"))).alias("months_since")))
    return (grid.join(counts, ["cohort", "months_since"], "left")
            .select("cohort", "months_since", "customer_count", F.coalesce("active_count", F.lit(0)).alias("active_count"))
            .withColumn("retention", F.col("active_count") / F.col("customer_count")))
