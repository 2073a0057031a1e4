"""Job: load the retail export from CSV and write the sales trend reports as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import trends
from basketry.operators.lines import dated_lines
from basketry.plans.common import output_dir
from basketry.sources.schemas import RETAIL_RECORDS
from basketry.sources.tables import read_csv, write_csv, write_table

BAD_RECORD = "_bad_record"


def load_csv_export(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load a CSV export with the declared types and report on its sales by week, month and year.

    ``path`` is a file or a folder of files with a header row. All records that fit the declared columns and types
    are returned as they are, copies included. The text of the others goes to
    ``quarantine``. The reports ``weekly_sales``, ``monthly_sales`` and ``yearly_sales`` are headed CSV. A missing
    export raises ``FileNotFoundError``, a header with other columns an error that names them.
    """
    base = output_dir(spark, "csv_export", out)
    write_table(read_csv(spark, path, RETAIL_RECORDS, bad_record=BAD_RECORD), f"{base}/parsed")
    parsed = spark.read.parquet(f"{base}/parsed")
    write_table(parsed.where(F.col(BAD_RECORD).isNotNull()).select(F.col(BAD_RECORD).alias("record")), f"{base}/quarantine")
    records = parsed.where(F.col(BAD_RECORD).isNull()).drop(BAD_RECORD)
    sale_lines = dated_lines(records)
    for name, report, period in (("weekly_sales", trends.weekly_sales, "week"), ("monthly_sales", trends.monthly_sales, "month"),
                                 ("yearly_sales", trends.yearly_sales, "year")):
        write_csv(report(sale_lines).coalesce(1).sortWithinPartitions(period), f"{base}/{name}")
    return records
