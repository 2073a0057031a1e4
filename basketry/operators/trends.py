"""Sales over calendar periods: day, week, month, year and pooled seasons.

Every period table is a ``groupBy`` on a calendar expression of the sale date;
the output has one row per period, so it is bounded by the calendar rather
than the data and is safe to broadcast, pivot or collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import sum_or_zero, trim_space
from basketry.functions.dates import month_start, week_start
from basketry.operators.lines import sales_by, with_sales


def daily_sales(dated: DataFrame) -> DataFrame:
    """``(ds, sales)``: sales per sale date; dates without lines are absent."""
    return sales_by(with_sales(dated), F.col("sale_date").alias("ds"))


def weekly_sales(dated: DataFrame) -> DataFrame:
    """``(week, sales)``: sales per Monday-to-Sunday week, labelled by its Monday."""
    return sales_by(with_sales(dated), week_start("sale_date").alias("week"))


def monthly_sales(dated: DataFrame) -> DataFrame:
    """``(month, sales)``: sales per calendar month, labelled by its first day."""
    return sales_by(with_sales(dated), month_start("sale_date").alias("month"))


def yearly_sales(dated: DataFrame) -> DataFrame:
    """``(year, sales)``: sales per calendar year."""
    return sales_by(with_sales(dated), F.year("sale_date").alias("year"))


def month_end_resample(dated: DataFrame, value: str = "total_sales") -> DataFrame:
    """Stored ``value`` per month labelled by its last day, empty months in between as 0.

    The month grid is generated from the data's first and last month with
    ``sequence`` over a one-row aggregate, then left-joined to the monthly
    sums; both sides hold one row per month.
    """
    monthly = dated.groupBy(month_start("sale_date").alias("m")).agg(
        sum_or_zero(value).alias(value))
    grid = (dated.agg(F.min(month_start("sale_date")).alias("lo"),
                      F.max(month_start("sale_date")).alias("hi"))
            .where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m")))
    return (grid.join(monthly, "m", "left")
            .select(F.last_day("m").alias("month_end"),
                    F.coalesce(F.col(value), F.lit(0.0)).alias(value)))


def month_year_pivot(dated: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Sales with month numbers as rows and one double column per calendar year.

    Cells are summed first (at most 12 rows per year), so the pivot works on a
    tiny table; a month and year without lines is null, one whose lines all
    have null sales is 0.
    """
    cells = sales_by(with_sales(dated), F.month("sale_date").alias("month"),
                     F.year("sale_date").alias("year"))
    grouped = cells.groupBy("month")
    pivoted = grouped.pivot("year", years) if years is not None else grouped.pivot("year")
    out = pivoted.agg(F.first("sales"))
    return out.select("month", *[F.col(f"`{c}`").cast("double").alias(str(c))
                                 for c in out.columns if c != "month"])


def month_of_year_sales(dated: DataFrame, value: str = "total_sales") -> DataFrame:
    """Stored ``value`` per month number, years pooled."""
    return dated.groupBy(F.month("sale_date").alias("month")).agg(sum_or_zero(value).alias(value))


def week_of_year_sales(dated: DataFrame, value: str = "total_sales") -> DataFrame:
    """Stored ``value`` per ISO week number of the sale date, years pooled."""
    return dated.groupBy(F.weekofyear("sale_date").alias("week_of_year")).agg(
        sum_or_zero(value).alias(value))


def seasonality_summary(monthly: DataFrame, month_col: str = "month",
                        value: str = "sales") -> DataFrame:
    """Per month number: total, mean and count of the monthly values.

    ``transaction_count`` counts months, not transactions.
    """
    return monthly.groupBy(F.month(month_col).alias("month")).agg(
        F.sum(value).alias("total_sales"), F.avg(value).alias("average_sales"),
        F.count(value).alias("transaction_count"))


def top_periods(dated: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best months and weeks by sales; equal sales rank the earlier period first."""
    months = monthly_sales(dated).select(F.lit("month").alias("grain"),
                                         F.col("month").alias("period_start"), "sales")
    weeks = weekly_sales(dated).select(F.lit("week").alias("grain"),
                                       F.col("week").alias("period_start"), "sales")
    w = Window.partitionBy("grain").orderBy(F.desc("sales"), F.asc("period_start"))
    ranked = months.unionByName(weeks).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "grain", F.col("rank").cast("int").alias("rank"), "period_start", "sales")


def region_monthly_sales(dated: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per store region and calendar month; lines without a mapped region are left out.

    Store codes on lines are trimmed before matching the directory. The
    directory has one row per store, so adaptive execution broadcasts it once
    measured.
    """
    located = (dated.withColumn("store_location", trim_space("store_location"))
               .join(stores.select("store_location", "region").where(F.col("region").isNotNull()),
                     "store_location"))
    return sales_by(with_sales(located), "region", month_start("sale_date").alias("month"))
