"""Streaming jobs over a landing folder: run to the end of the landed files and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.streaming import lines as stream


def ingest_landed_export(spark: SparkSession, landing_dir: str, state_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Ingest every landed file into the typed line table; return the table.

    ``state_dir`` holds the line table, the quarantine and the checkpoints;
    running again after a stop continues from the last finished batch.
    """
    stream.start_line_ingest(spark, landing_dir, f"{state_dir}/lines", f"{state_dir}/quarantine",
                             f"{state_dir}/checkpoints", files_per_batch).awaitTermination()
    return stream.read_lines(spark, f"{state_dir}/lines")


def daily_sales_from_landing(spark: SparkSession, landing_dir: str, state_dir: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Keep daily sales up to date over the landed files; return the current totals."""
    lines = stream.landed_lines(spark, landing_dir, files_per_batch).select(
        *stream.LINE_KEY, "ingested_at", "transaction_date", "quantity", "unit_price")
    stream.start_running_totals(lines, stream.daily_totals, "sales", f"{state_dir}/daily_sales").awaitTermination()
    return stream.read_running_totals(spark, f"{state_dir}/daily_sales")


def channel_hourly_from_landing(spark: SparkSession, landing_dir: str, state_dir: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Keep stored sales per channel and hour up to date over the landed files."""
    lines = stream.landed_lines(spark, landing_dir, files_per_batch).select(
        *stream.LINE_KEY, "ingested_at", "channel", "transaction_hour", "total_sales")
    stream.start_running_totals(lines, stream.channel_hour_totals, "total_sales",
                                f"{state_dir}/channel_hourly").awaitTermination()
    return stream.read_running_totals(spark, f"{state_dir}/channel_hourly")
