"""One table of totals for every combination of dimension values, subtotals and grand total included."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import sum_or_zero
from basketry.session import new_run_dir


def with_subtotals(row: Column, dimensions: Sequence[str]) -> Column:
    """All combinations that ``row`` counts in; a dimension without a value stands for all its values."""
    return F.array(*[
        F.struct(*[(row[name] if kept else F.lit(None)).alias(name) for name, kept in zip(dimensions, choice)])
        for choice in product((True, False), repeat=len(dimensions))])


def numbered_combinations(lines: DataFrame, dimensions: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """All combinations with a number each as ``_row``, and every place with the list of those it counts in as ``_rows``.

    Both are as small as the finished report, so they are written and read back.
    """
    spark, base = lines.sparkSession, new_run_dir(lines.sparkSession, "combinations")
    places = lines.select(*dimensions).distinct().select(
        F.struct(*dimensions).alias("_place"), F.inline(with_subtotals(F.struct(*dimensions), dimensions)))
    places.write.parquet(f"{base}/places")
    places = spark.read.parquet(f"{base}/places")
    places.select(*dimensions).distinct().withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    same = reduce(and_, [places[name].eqNullSafe(rows[name]) for name in dimensions])
    places.join(rows, same).groupBy("_place").agg(F.collect_list("_row").alias("_rows")).select("_place.*", "_rows").write.parquet(
        f"{base}/rows_of_places")
    return rows, spark.read.parquet(f"{base}/rows_of_places")


def distinct_by_combination(placed: DataFrame, key: str, out: str) -> DataFrame:
    """How many different ``key`` values the combinations have whose numbers are listed in ``_rows``.

    Each key is reduced to the set of places where it occurs before it is shuffled, so one with very many lines weighs no
    more than the dimensions have combinations. Its combinations are made distinct within its own row, so that a task
    needn't remember those of all its keys.
    """
    return (placed.groupBy(key).agg(F.collect_set("_rows").alias("_places"))
            .select(F.explode(F.array_distinct(F.flatten("_places"))).alias("_row"))
            .groupBy("_row").agg(F.count(F.lit(1)).alias(out)))


def sales_cube(lines: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sales, units, transactions and customers of every combination of ``dimensions``, which may not be null.

    ``lines`` are distinct, with ``sales``. Sums are formed per combination of values first and then added up;
    distinct transactions and customers don't add up and are counted on their own.
    """
    dimensions = list(dimensions)
    sums = (lines.groupBy(*dimensions).agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("units"))
            .select("sales", "units", F.inline(with_subtotals(F.struct(*dimensions), dimensions))))
    rows, places = numbered_combinations(lines, dimensions)
    placed = lines.join(places, dimensions)
    parts = [sums, *[distinct_by_combination(placed, key, out).join(rows, "_row").drop("_row")
                     for key, out in (("transaction_id", "transactions"), ("customer_id", "customers"))]]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    return together.groupBy(*dimensions).agg(
        sum_or_zero("sales").alias("sales"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.sum("transactions").alias("transactions"), F.sum("customers").alias("customers"))
