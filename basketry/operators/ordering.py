"""Positions in a total order without gathering rows into one partition.

A window with no partition key, or one keyed by a hot value (a busy day, the
walk-in account), sends its rows to a single task. Instead the rows are
range-partitioned and sorted on the order, each row takes its position inside
its partition from ``monotonically_increasing_id``, and a table with one row
per partition supplies the running offsets. The numbered rows are checkpointed
to the shared folder first, so the counts and the final join read the same
partitioning even when an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import shared_dir

_PID = "_basketry_pid"
_LOCAL = "_basketry_local"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def global_index(df: DataFrame, order: list[str | Column], out: str = "index",
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based position of each row in ascending ``order``.

    ``order`` must be unique per row for the numbering to be reproducible.
    """
    n = _partitions(df, partitions)
    shared_dir(df.sparkSession)
    sorted_rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = (sorted_rows
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_LOCAL, F.monotonically_increasing_id()
                            - F.shiftleft(F.col(_PID).cast("long"), 33))
                .checkpoint(eager=True))
    counts = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    # One row per partition of this job: bounded by the partition count.
    return (numbered.join(F.broadcast(offsets), _PID)
            .withColumn(out, (F.col("_offset") + F.col(_LOCAL)).cast("long"))
            .drop(_PID, _LOCAL, "_offset"))


def rank_within_group(df: DataFrame, group: list[str], value: str, tiebreak: list[str],
                      out: str = "rank", count_out: str = "group_count",
                      partitions: int | None = None) -> DataFrame:
    """Add the 0-based rank of ``value`` within each group and the group size.

    Built on ``global_index`` over ``(group, value, tiebreak)``, so a group
    holding a large share of all rows is spread across many tasks.
    """
    indexed = global_index(df, [*group, value, *tiebreak], "_g", partitions)
    starts = indexed.groupBy(*group).agg(F.min("_g").alias("_start"),
                                         F.count(F.lit(1)).alias(count_out))
    return (indexed.join(starts, group)
            .withColumn(out, F.col("_g") - F.col("_start"))
            .drop("_g", "_start"))


def running_total(df: DataFrame, order: list[str | Column], values: list[str],
                  partitions: int | None = None, inclusive: bool = True) -> DataFrame:
    """Add ``<v>_cum``: the running sum of each of ``values`` in ascending ``order``.

    The rows are range-partitioned on ``order``; each partition sums its own
    rows in order, and a table with one row per partition supplies what the
    earlier partitions add. ``inclusive=False`` leaves the current row out.
    """
    n = _partitions(df, partitions)
    shared_dir(df.sparkSession)
    parted = (df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))
    frame = Window.partitionBy(_PID).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = parted.withColumns({f"_{v}_local": F.coalesce(F.sum(v).over(frame), F.lit(0)) for v in values})
    totals = parted.groupBy(_PID).agg(*[F.sum(v).alias(f"_{v}_part") for v in values])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, *[F.coalesce(F.sum(f"_{v}_part").over(before), F.lit(0)).alias(f"_{v}_offset")
                                    for v in values])
    # One row per partition of this job.
    out = local.join(F.broadcast(offsets), _PID)
    return out.withColumns({f"{v}_cum": F.col(f"_{v}_offset") + F.col(f"_{v}_local") for v in values}).drop(
        _PID, *[f"_{v}_local" for v in values], *[f"_{v}_offset" for v in values])
