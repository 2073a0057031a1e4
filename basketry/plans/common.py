"""Shared inputs of the jobs: the distinct, dated and current views of the tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from basketry.operators.lines import current_customers, dated_lines, distinct_lines
from basketry.session import new_run_dir
from basketry.sources.tables import read_table

SQL_DIR = Path(__file__).with_name("sql")
T = TypeVar("T")
AS_OF = "2021-12-31"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_records")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct basket lines of the export, dated or not."""
    return distinct_lines(records(spark, data_dir))


def dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with a readable ``M-d-yyyy`` date, as ``sale_date``."""
    return dated_lines(records(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current CRM snapshot of every customer."""
    return current_customers(read_table(spark, data_dir, "customer_profiles"))


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers with a stored churn label."""
    return customers(spark, data_dir).where("churn IS NOT NULL")


def output_dir(spark: SparkSession, job: str, given: str | None) -> str:
    """The folder a job writes to: the caller's, or a fresh one in the shared folder."""
    return given.rstrip("/") if given else new_run_dir(spark, job)


def side_by_side(jobs: Sequence[Callable[[], T]], workers: int) -> list[T]:
    """Run independent jobs in threads that each carry their own copy of the session's properties."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(job)) for job in jobs]]


def sql_text(name: str) -> str:
    """DuckDB SQL that states what the job ``name`` returns, over views named as the tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
