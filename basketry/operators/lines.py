"""Basket lines and current customers: the two views every analysis starts from.

The export delivers some lines twice as exact copies, and the CRM keeps several
snapshots per customer. Both are resolved with aggregations that combine
map-side, so a hot key (the walk-in account holds a large share of all lines)
is reduced before it reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import line_sales, sum_or_zero
from basketry.functions.dates import parse_mdy

LINE_KEY = ("transaction_id", "line_number")


def distinct_lines(records: DataFrame) -> DataFrame:
    """One row per ``(transaction_id, line_number)``; copies are identical, so any one is kept."""
    return records.dropDuplicates(list(LINE_KEY))


def dated_lines(records: DataFrame, date_col: str = "transaction_date",
                out: str = "sale_date") -> DataFrame:
    """Distinct lines whose text date reads as ``M-d-yyyy``, with the parsed ``sale_date``.

    The filter runs before the deduplication (copies share their date text),
    so undated lines never reach the shuffle.
    """
    parsed = records.withColumn(out, parse_mdy(F.col(date_col)))
    return distinct_lines(parsed.filter(F.col(out).isNotNull()))


def with_sales(lines: DataFrame, out: str = "sales") -> DataFrame:
    """Add ``quantity * unit_price``; null when either is null, negative quantities count."""
    return lines.withColumn(out, line_sales())


def sales_by(lines: DataFrame, *keys: Column | str, value: str = "sales",
             out: str = "sales") -> DataFrame:
    """Sum of ``value`` per key; nulls add nothing and an all-null group has 0."""
    return lines.groupBy(*keys).agg(sum_or_zero(value).alias(out))


def current_customers(profiles: DataFrame) -> DataFrame:
    """The latest snapshot (by ``updated_at``) of every customer.

    ``max_by`` over a struct is a partial aggregate, so each task keeps only its
    latest row per customer before the shuffle. Rows equal in customer and
    time are copies, so ties are harmless.
    """
    others = [c for c in profiles.columns if c != "customer_id"]
    latest = (profiles.groupBy("customer_id")
              .agg(F.max_by(F.struct(*others), F.col("updated_at")).alias("_row")))
    return latest.select("customer_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def customer_purchase_metrics(dated: DataFrame, as_of: str = "2021-12-31") -> DataFrame:
    """Per customer with dated lines: line count, mean sale and purchase recency.

    ``transaction_count`` counts lines; ``avg_sales`` is the mean of non-null
    ``quantity * unit_price``; ``days_since_first_purchase`` and
    ``recency_days`` count days from the first and last sale to ``as_of``.
    """
    as_of_day = F.to_date(F.lit(as_of))
    return (with_sales(dated).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg("sales").alias("avg_sales"),
        F.datediff(as_of_day, F.min("sale_date")).alias("days_since_first_purchase"),
        F.datediff(as_of_day, F.max("sale_date")).alias("recency_days"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    ))


def churn_label(df: DataFrame, recency_col: str = "recency_days", days: int = 30,
                out: str = "churn") -> DataFrame:
    """1 when recency is strictly over ``days``, else 0 (null included)."""
    return df.withColumn(out, F.when(F.col(recency_col) > days, 1).otherwise(0))
