"""Sales measures and safe statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_sales(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """``quantity * unit_price`` as a double; null when either is null."""
    return F.col(quantity).cast("double") * F.col(unit_price).cast("double")


def sum_or_zero(col: Column | str) -> Column:
    """Sum that skips nulls and gives 0 for a group of nulls only."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def safe_corr(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation over non-null pairs; null when either side is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def safe_slope(y: Column | str, x: Column | str) -> Column:
    """Least-squares slope of ``y`` on ``x``; null when ``x`` is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))


def flag_yes(col: Column | str, true_value: str = "Yes") -> Column:
    """1 when the text is exactly ``true_value``, else 0 (null included)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == F.lit(true_value), 1).otherwise(0)


def ordinal_level(col: Column | str) -> Column:
    """Low 1, Medium 2, High 3, anything else 0."""
    col = F.col(col) if isinstance(col, str) else col
    return (F.when(col == "Low", 1).when(col == "Medium", 2)
            .when(col == "High", 3).otherwise(0))


def trim_space(col: Column | str) -> Column:
    """Text without outer white space of any kind (spaces, tabs, line breaks)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"^\s+|\s+$", "")
