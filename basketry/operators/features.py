"""Per-line and per-customer features: value, purchase gaps, variety, period sales, positions.

Customer features are computed with aggregates and joined back rather than
with windows partitioned by customer: a window sends all lines of one
customer to one task, and the walk-in account alone holds a large share of
the lines. Aggregates combine map-side, and the join back is a sort-merge
join that adaptive execution splits when a key is skewed.

The features of lines take ``onto``: rows that hold the same lines and get the feature as added columns. A table
of many features is built that way without joining lines to lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import sum_or_zero
from basketry.functions.dates import month_start
from basketry.operators.lines import with_sales
from basketry.operators.ordering import global_index

LINE_ORDER = ("sale_date", "transaction_id", "line_number")


def lifetime_value(dated: DataFrame) -> DataFrame:
    """Per customer: lines, mean sale, lifespan in days and ``avg * lines * lifespan / 365``."""
    per_customer = with_sales(dated).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.avg("sales").alias("avg_sales"),
        F.datediff(F.max("sale_date"), F.min("sale_date")).alias("lifespan_days"))
    clv = (F.when(F.col("avg_sales").isNull(), F.lit(None).cast("double"))
           .when(F.col("lifespan_days") == 0, F.lit(0.0))
           .otherwise(F.col("avg_sales") * F.col("line_count") * F.col("lifespan_days") / 365.0))
    return per_customer.withColumn("customer_lifetime_value", clv)


def sales_by_clv(dated: DataFrame, decimals: int = 2) -> DataFrame:
    """Mean line sales per distinct rounded lifetime value, ascending.

    Each customer carries its sales sum and count, so the per-value mean is a
    second aggregate over customers and the lines are not joined back.
    """
    per_customer = with_sales(dated).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("sales").alias("avg_sales"),
        F.sum("sales").alias("s"), F.count("sales").alias("c"),
        F.datediff(F.max("sale_date"), F.min("sale_date")).alias("span"))
    clv = (F.when(F.col("span") == 0, F.lit(0.0))
           .otherwise(F.col("avg_sales") * F.col("n") * F.col("span") / 365.0))
    return (per_customer.where(F.col("avg_sales").isNotNull())
            .withColumn("clv", F.bround(clv, decimals))
            .groupBy("clv").agg((F.sum("s") / F.sum("c")).alias("avg_sales"))
            .orderBy("clv"))


def days_between_purchases(dated: DataFrame, onto: DataFrame | None = None) -> DataFrame:
    """Days since the same customer's previous line (0 for the first and within a basket day).

    The previous line of a line is on the same day unless the line is the
    first of its customer-day; only those first lines take the gap to the
    customer's previous sale day. Gaps are found on the customer-day table,
    whose size per customer is bounded by the number of calendar days.
    """
    days = dated.groupBy("customer_id", "sale_date").agg(
        F.min(F.struct("transaction_id", "line_number")).alias("_first"))
    by_customer = Window.partitionBy("customer_id").orderBy("sale_date")
    days = days.withColumn("_gap", F.coalesce(
        F.datediff("sale_date", F.lag("sale_date").over(by_customer)), F.lit(0)))
    columns = ["transaction_id", "line_number", "customer_id", "sale_date"] if onto is None else onto.columns
    joined = (dated if onto is None else onto).select(*columns).join(days, ["customer_id", "sale_date"])
    is_first = ((F.col("_first.transaction_id") == F.col("transaction_id"))
                & (F.col("_first.line_number") == F.col("line_number")))
    return joined.select(*columns, F.when(is_first, F.col("_gap")).otherwise(0).cast("int")
                         .alias("days_since_previous"))


def basket_variety(lines: DataFrame, category: str = "product_category", onto: DataFrame | None = None) -> DataFrame:
    """Per line: the customer's distinct non-null category count, and quantity times it."""
    variety = lines.groupBy("customer_id").agg(
        F.count_distinct(category).alias("product_variety"))
    columns = ["transaction_id", "line_number", "customer_id"] if onto is None else onto.columns
    return ((lines.select(*columns, "quantity") if onto is None else onto)
            .join(variety, "customer_id")
            .select(*columns, "product_variety",
                    (F.col("quantity").cast("long") * F.col("product_variety")).alias("basket_variety")))


def monthly_sales_feature(dated: DataFrame, onto: DataFrame | None = None) -> DataFrame:
    """Per dated line: the total sales of its calendar month."""
    months = with_sales(dated).groupBy(month_start("sale_date").alias("_month")).agg(sum_or_zero("sales").alias("month_sales"))
    columns = ["transaction_id", "line_number", F.col("_month").alias("month")] if onto is None else onto.columns
    # One row per calendar month: bounded by the span of dates.
    return ((dated if onto is None else onto).withColumn("_month", month_start("sale_date"))
            .join(F.broadcast(months), "_month").select(*columns, "month_sales"))


def seasonal_average_feature(dated: DataFrame, onto: DataFrame | None = None) -> DataFrame:
    """Per dated line: the mean line sales of its month number over all years."""
    seasons = with_sales(dated).groupBy(F.month("sale_date").alias("_month")).agg(F.avg("sales").alias("seasonal_avg_sales"))
    columns = ["transaction_id", "line_number", F.col("_month").alias("month")] if onto is None else onto.columns
    # At most twelve rows.
    return ((dated if onto is None else onto).withColumn("_month", F.month("sale_date"))
            .join(F.broadcast(seasons), "_month").select(*columns, "seasonal_avg_sales"))


def time_index(dated: DataFrame, out: str = "time_index") -> DataFrame:
    """Position 0..n-1 of each dated line in (sale date, transaction, line) order."""
    return global_index(dated.select("transaction_id", "line_number", "sale_date"),
                        list(LINE_ORDER), out)


def walk_forward_folds(dated: DataFrame, folds: int = 10) -> DataFrame:
    """Test fold of each dated line: fold f tests positions f*s .. (f+1)*s - 1, s = n // folds.

    The first block and leftover positions are in no test fold (null).
    """
    indexed = time_index(dated, "position")
    size = indexed.agg(F.floor(F.count(F.lit(1)) / folds).cast("long").alias("_s"))
    fold = F.floor(F.try_divide(F.col("position"), F.col("_s"))).cast("int")
    # ``size`` is a single row.
    return (indexed.crossJoin(F.broadcast(size))
            .select("transaction_id", "line_number", "position",
                    F.when((F.col("_s") > 0) & (fold >= 1) & (fold <= folds - 1), fold)
                    .alias("test_fold")))


def date_features(df: DataFrame, col: str = "sale_date") -> DataFrame:
    """Calendar parts of a date: year, month, quarter, year-month (first day), weekday (Monday 0), season.

    ``season`` is the month number, the seasonal bucket the trend reports use.
    """
    return df.withColumns({
        "year": F.year(col), "month": F.month(col), "quarter": F.quarter(col),
        "year_month": month_start(col), "weekday": F.weekday(col), "season": F.month(col)})
